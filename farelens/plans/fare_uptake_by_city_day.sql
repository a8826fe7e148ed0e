-- Fare uptake per city and pickup day.
WITH fares AS (
    SELECT booking_id AS id, max(CASE WHEN new_value IS NULL THEN NULL WHEN regexp_extract(new_value, '^ *([+-]?[0-9]+)', 1) = '' THEN 0
             ELSE coalesce(try_cast(regexp_extract(new_value, '^ *([+-]?[0-9]+)', 1) AS BIGINT),
                           CASE WHEN starts_with(regexp_extract(new_value, '^ *([+-]?[0-9]+)', 1), '-') THEN -9223372036854775808 ELSE 9223372036854775807 END) END) AS max_fare
    FROM app_bookingmodificationlog WHERE action = 'optional_fare' GROUP BY 1
),
uptake AS (
    SELECT b.city_id, CAST(b.pickup_datetime AS DATE) AS pickup_date, f.id IS NOT NULL AS has_fare, f.max_fare
    FROM app_booking b LEFT JOIN fares f ON f.id = b.id WHERE b.pickup_datetime IS NOT NULL
)
SELECT city_id, pickup_date, count(*) AS bookings, count(*) FILTER (WHERE has_fare) AS fare_bookings,
       count(*) FILTER (WHERE has_fare) / count(*) AS fare_share, avg(max_fare) AS avg_max_fare
FROM uptake GROUP BY 1, 2
