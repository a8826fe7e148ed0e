-- Assignment by added fare amount among June 2025 fare bookings.
WITH fare AS (
    SELECT booking_id AS id,
           max(CASE
                 WHEN new_value IS NULL THEN NULL
                 WHEN regexp_extract(new_value, '^ *([+-]?[0-9]+)', 1) = '' THEN 0
                 ELSE coalesce(try_cast(regexp_extract(new_value, '^ *([+-]?[0-9]+)', 1) AS BIGINT),
                               CASE WHEN starts_with(regexp_extract(new_value, '^ *([+-]?[0-9]+)', 1), '-')
                                    THEN -9223372036854775808 ELSE 9223372036854775807 END)
               END) AS pickup_fare_added,
           min(created_at) AS pickup_fare_additions
    FROM app_bookingmodificationlog
    WHERE action = 'optional_fare'
    GROUP BY booking_id
),
first_cancellation AS (
    SELECT booking_id, cancelled_at, cancellation_reason
    FROM (SELECT booking_id, cancelled_at, cancellation_reason,
                 row_number() OVER (PARTITION BY booking_id
                                    ORDER BY cancelled_at ASC NULLS LAST, cancellation_reason ASC NULLS LAST) AS rn
          FROM app_cancellationlog)
    WHERE rn = 1
),
facts AS (
    SELECT b.booking_id, b.status, b.city_id, b.is_picknow, b.created_at, b.pickup_datetime,
           s.driver_assigned_at, b.driver_id AS assigned_driver_id, c.cancelled_at, d.distance,
           f.pickup_fare_added, ch.additional_charge,
           CAST(round(ch.additional_charge * 0.80, 2) AS DECIMAL(14,2)) AS pickup_fare_charged_from_customer,
           e.trip_incentive,
           CAST(0.80 * ch.additional_charge + e.trip_incentive AS DECIMAL(16,4)) AS total_to_driver,
           f.pickup_fare_additions, u.first_name, u.last_name, b.customer_mobile, c.cancellation_reason,
           date_diff('microsecond', b.created_at, f.pickup_fare_additions) / 60000000.0 AS time_after_pickup_fare_added,
           date_diff('microsecond', f.pickup_fare_additions, c.cancelled_at) / 60000000.0 AS time_cancelled_after_pickup_added
    FROM app_booking b
    JOIN fare f ON f.id = b.id
    LEFT JOIN (SELECT booking_id, min(driver_assigned_at) AS driver_assigned_at
               FROM app_bookingsummary GROUP BY booking_id) s ON s.booking_id = b.id
    LEFT JOIN (SELECT booking_id, max(distance) AS distance
               FROM app_bookingassigndetail GROUP BY booking_id) d ON d.booking_id = b.id
    LEFT JOIN (SELECT booking_id, max(additional_charge) AS additional_charge
               FROM app_bookingfare GROUP BY booking_id) ch ON ch.booking_id = b.id
    LEFT JOIN (SELECT booking_id, max(trip_incentive) AS trip_incentive
               FROM settlements_driverearning GROUP BY booking_id) e ON e.booking_id = b.id
    LEFT JOIN first_cancellation c ON c.booking_id = b.id
    LEFT JOIN auth_user u ON u.id = b.user_id
    WHERE CAST(b.pickup_datetime AS DATE) BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
      AND b.customer_mobile IS NOT NULL
      AND b.customer_mobile NOT IN ('5550000001', '5550000002', '5550000003', '5550000004')
),
m AS (SELECT *, CASE WHEN driver_assigned_at >= pickup_fare_additions
                     THEN date_diff('microsecond', pickup_fare_additions, driver_assigned_at) / 60000000.0 END AS minutes FROM facts)
SELECT pickup_fare_added, count(*) AS bookings, count(driver_assigned_at) AS assigned,
       count(*) FILTER (WHERE driver_assigned_at >= pickup_fare_additions) AS assigned_after_fare,
       quantile_disc(minutes, 0.5) AS median_minutes_to_assign
FROM m GROUP BY 1
