-- Drivers and openers per booking before and after the fare.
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
event_extract AS (
    SELECT DISTINCT ON (_id) _id, booking_id, driver_id, event_name, event_time, meta_data
    FROM booking_impression
    WHERE booking_id IN (SELECT booking_id FROM facts)
),
events_with_meta AS (
    SELECT x.*, f.pickup_fare_additions
    FROM event_extract x JOIN facts f ON f.booking_id = x.booking_id
    WHERE x.meta_data IS NOT NULL AND NOT regexp_full_match(x.meta_data, '\s*null\s*')
),
offers AS (
    SELECT o.booking_id AS booking_id_org, b.booking_id AS code, o.driver_id AS offer_driver_id,
           o.created_at AS broadcasted_at, i.distance AS broadcast_distance, i.incentive_amount
    FROM dispatch_broadcastbooking o
    JOIN app_booking b ON b.id = o.booking_id
    LEFT JOIN dispatch_incentivebookingbroadcast i ON i.broadcast_booking_id = o.id
),
matched AS (
    SELECT e.*, o.booking_id_org, o.broadcasted_at, o.broadcast_distance, o.incentive_amount
    FROM events_with_meta e
    LEFT JOIN offers o ON o.code = e.booking_id AND o.offer_driver_id IS NOT DISTINCT FROM e.driver_id
),
flags AS (
    SELECT booking_id, bool_or(booking_id_org IS NOT NULL) AS is_broadcast FROM matched GROUP BY booking_id
),
object_rows AS (
    SELECT m.*, fl.is_broadcast,
           CASE WHEN json_valid(m.meta_data) THEN m.meta_data ELSE '{}' END AS safe_meta
    FROM matched m JOIN flags fl ON fl.booking_id = m.booking_id
    WHERE try(json_type(m.meta_data)) = 'OBJECT'
),
valued AS (
    SELECT booking_id, driver_id, event_name, event_time + INTERVAL 330 MINUTE AS event_time, meta_data,
           pickup_fare_additions, booking_id_org, broadcasted_at, broadcast_distance, incentive_amount,
           CASE
             WHEN NOT json_exists(safe_meta, '$.pf') THEN 0.0
             WHEN json_type(safe_meta, '$.pf') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  THEN CAST(json_extract_string(safe_meta, '$.pf') AS DOUBLE)
             WHEN json_type(safe_meta, '$.pf') = 'BOOLEAN'
                  THEN CASE WHEN json_extract_string(safe_meta, '$.pf') = 'true' THEN 1.0 ELSE 0.0 END
           END AS pf,
           CASE
             WHEN NOT json_exists(safe_meta, '$.pf_elg') THEN -1.0
             WHEN json_type(safe_meta, '$.pf_elg') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  THEN CAST(json_extract_string(safe_meta, '$.pf_elg') AS DOUBLE)
             WHEN json_type(safe_meta, '$.pf_elg') = 'BOOLEAN'
                  THEN CASE WHEN json_extract_string(safe_meta, '$.pf_elg') = 'true' THEN 1.0 ELSE 0.0 END
           END AS pf_elg,
           is_broadcast
    FROM object_rows
),
labelled AS (
    SELECT booking_id, driver_id, event_name, event_time, meta_data, pickup_fare_additions,
           booking_id_org, broadcasted_at, broadcast_distance, incentive_amount, pf, pf_elg,
           CASE WHEN pickup_fare_additions > event_time AND pf = 0 THEN 'before_adding' ELSE 'after_adding' END AS category,
           CASE WHEN pf_elg = 1 THEN 'with_pf_elg' ELSE 'without_pf_elg' END AS pf_elg_category,
           is_broadcast
    FROM valued
),
driver_phases AS (
    SELECT booking_id, is_broadcast, category, driver_id,
           bool_or(event_name = 'booking_details_open') AS opened
    FROM labelled GROUP BY 1, 2, 3, 4
)
SELECT booking_id, is_broadcast,
       count(driver_id) FILTER (WHERE category = 'before_adding') AS drivers_before,
       count(driver_id) FILTER (WHERE category = 'after_adding') AS drivers_after,
       count(driver_id) FILTER (WHERE category = 'before_adding' AND opened) AS opens_before,
       count(driver_id) FILTER (WHERE category = 'after_adding' AND opened) AS opens_after,
       count(driver_id) FILTER (WHERE category = 'after_adding')
         - count(driver_id) FILTER (WHERE category = 'before_adding') AS driver_delta
FROM driver_phases GROUP BY 1, 2
