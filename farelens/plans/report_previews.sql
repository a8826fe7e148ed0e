-- First five rows of each engagement report in key order.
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
context AS (
    SELECT booking_id,
           strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
           strftime(cancelled_at, '%Y-%m-%d %H:%M:%S') AS cancelled_at,
           status,
           strftime(pickup_fare_additions, '%Y-%m-%d %H:%M:%S') AS pickup_fare_additions,
           round_even(time_after_pickup_fare_added * 100, 0) / 100 AS time_after_pickup_fare_added,
           round_even(time_cancelled_after_pickup_added * 100, 0) / 100 AS time_cancelled_after_pickup_added,
           cancellation_reason
    FROM facts
),
nbb_rows AS (
    SELECT * FROM labelled WHERE is_broadcast = false AND category = 'before_adding'
),
nbb_sets AS (
    SELECT booking_id, driver_id, list(DISTINCT coalesce(event_name, chr(0)) ORDER BY coalesce(event_name, chr(0))) AS names
    FROM nbb_rows WHERE driver_id IS NOT NULL GROUP BY booking_id, driver_id
),
nbb_classes AS (
    SELECT booking_id,
           CAST(count(*) FILTER (WHERE cls = 'both') AS BIGINT) AS c_both, CAST(count(*) FILTER (WHERE cls = 'none') AS BIGINT) AS c_none,
           CAST(count(*) FILTER (WHERE cls = 'only_booking_details_open') AS BIGINT) AS c_open, CAST(count(*) FILTER (WHERE cls = 'only_booking_impression') AS BIGINT) AS c_imp
    FROM (SELECT booking_id, CASE WHEN list_contains(names, 'booking_impression') AND list_contains(names, 'booking_details_open') THEN 'both'
                WHEN names = ['booking_impression'] THEN 'only_booking_impression'
                WHEN names = ['booking_details_open'] THEN 'only_booking_details_open'
                ELSE 'none' END AS cls FROM nbb_sets) GROUP BY booking_id
),
nbb_counts AS (
    SELECT booking_id, CAST(count(DISTINCT driver_id) AS BIGINT) AS total_unique_drivers,
           CAST(count(*) FILTER (WHERE event_name = 'booking_details_open') AS BIGINT) AS booking_details_open,
           CAST(count(*) FILTER (WHERE event_name = 'booking_impression') AS BIGINT) AS booking_impression,
           CAST(count(*) FILTER (WHERE event_name = 'booking_share') AS BIGINT) AS booking_share
    FROM nbb_rows GROUP BY booking_id
),
nbb AS (
    SELECT c.booking_id, c.total_unique_drivers, c.booking_details_open, c.booking_impression, c.booking_share,
           coalesce(k.c_both, 0) AS drivers_with_both_events, coalesce(k.c_none, 0) AS drivers_with_no_events,
           coalesce(k.c_open, 0) AS drivers_with_only_booking_details_open,
           coalesce(k.c_imp, 0) AS drivers_with_only_booking_impression,
           x.created_at, x.cancelled_at, x.status, x.pickup_fare_additions, x.time_after_pickup_fare_added, x.time_cancelled_after_pickup_added, x.cancellation_reason
    FROM nbb_counts c
    LEFT JOIN nbb_classes k ON k.booking_id = c.booking_id
    LEFT JOIN context x ON x.booking_id = c.booking_id
),
nba_rows AS (
    SELECT * FROM labelled WHERE is_broadcast = false AND category = 'after_adding'
),
nba_sets AS (
    SELECT booking_id, pf_elg_category, driver_id,
           list(DISTINCT coalesce(event_name, chr(0)) ORDER BY coalesce(event_name, chr(0))) AS names
    FROM nba_rows WHERE driver_id IS NOT NULL GROUP BY booking_id, pf_elg_category, driver_id
),
nba_classes AS (
    SELECT booking_id, pf_elg_category, CAST(count(*) AS BIGINT) AS drivers,
           CAST(count(*) FILTER (WHERE cls = 'both') AS BIGINT) AS c_both, CAST(count(*) FILTER (WHERE cls = 'none') AS BIGINT) AS c_none,
           CAST(count(*) FILTER (WHERE cls = 'only_booking_details_open') AS BIGINT) AS c_open, CAST(count(*) FILTER (WHERE cls = 'only_booking_impression') AS BIGINT) AS c_imp
    FROM (SELECT booking_id, pf_elg_category, CASE WHEN list_contains(names, 'booking_impression') AND list_contains(names, 'booking_details_open') THEN 'both'
                WHEN list_contains(names, 'booking_impression') THEN 'only_booking_impression'
                WHEN list_contains(names, 'booking_details_open') THEN 'only_booking_details_open'
                ELSE 'none' END AS cls FROM nba_sets)
    GROUP BY booking_id, pf_elg_category
),
nba_counts AS (
    SELECT booking_id, pf_elg_category,
           CAST(count(*) FILTER (WHERE event_name = 'booking_details_open') AS BIGINT) AS booking_details_open,
           CAST(count(*) FILTER (WHERE event_name = 'booking_impression') AS BIGINT) AS booking_impression,
           CAST(count(*) FILTER (WHERE event_name = 'booking_share') AS BIGINT) AS booking_share
    FROM nba_rows GROUP BY booking_id, pf_elg_category
),
nba AS (
    SELECT k.booking_id, k.pf_elg_category, k.drivers AS total_unique_drivers,
           k.c_imp AS drivers_with_only_booking_impression, k.c_open AS drivers_with_only_booking_details_open,
           k.c_both AS drivers_with_both_events, k.c_none AS drivers_with_no_events,
           c.booking_details_open AS total_booking_details_open_count,
           c.booking_impression AS total_booking_impression_count, c.booking_share,
           x.created_at, x.cancelled_at, x.status, x.pickup_fare_additions, x.time_after_pickup_fare_added, x.time_cancelled_after_pickup_added, x.cancellation_reason
    FROM nba_classes k
    JOIN nba_counts c ON c.booking_id = k.booking_id AND c.pf_elg_category = k.pf_elg_category
    LEFT JOIN context x ON x.booking_id = k.booking_id
),
bb_rows AS (
    SELECT * FROM labelled WHERE is_broadcast = true AND category = 'before_adding'
),
bb_sets AS (
    SELECT booking_id, driver_id, list(DISTINCT coalesce(event_name, chr(0)) ORDER BY coalesce(event_name, chr(0))) AS names
    FROM bb_rows WHERE driver_id IS NOT NULL GROUP BY booking_id, driver_id
),
bb_classes AS (
    SELECT booking_id,
           CAST(count(*) FILTER (WHERE cls = 'both') AS BIGINT) AS c_both, CAST(count(*) FILTER (WHERE cls = 'none') AS BIGINT) AS c_none,
           CAST(count(*) FILTER (WHERE cls = 'only_booking_details_open') AS BIGINT) AS c_open, CAST(count(*) FILTER (WHERE cls = 'only_booking_impression') AS BIGINT) AS c_imp
    FROM (SELECT booking_id, CASE WHEN list_contains(names, 'booking_impression') AND list_contains(names, 'booking_details_open') THEN 'both'
                WHEN names = ['booking_impression'] THEN 'only_booking_impression'
                WHEN names = ['booking_details_open'] THEN 'only_booking_details_open'
                ELSE 'none' END AS cls FROM bb_sets) GROUP BY booking_id
),
bb_counts AS (
    SELECT booking_id, CAST(count(DISTINCT driver_id) AS BIGINT) AS total_unique_drivers,
           CAST(count(*) FILTER (WHERE event_name = 'booking_details_open') AS BIGINT) AS booking_details_open,
           CAST(count(*) FILTER (WHERE event_name = 'booking_impression') AS BIGINT) AS booking_impression,
           CAST(count(*) FILTER (WHERE event_name = 'booking_share') AS BIGINT) AS booking_share
    FROM bb_rows GROUP BY booking_id
),
bb AS (
    SELECT c.booking_id, c.total_unique_drivers, c.booking_details_open, c.booking_impression, c.booking_share,
           coalesce(k.c_both, 0) AS drivers_with_both_events, coalesce(k.c_none, 0) AS drivers_with_no_events,
           coalesce(k.c_open, 0) AS drivers_with_only_booking_details_open,
           coalesce(k.c_imp, 0) AS drivers_with_only_booking_impression,
           x.created_at, x.cancelled_at, x.status, x.pickup_fare_additions, x.time_after_pickup_fare_added, x.time_cancelled_after_pickup_added, x.cancellation_reason
    FROM bb_counts c
    LEFT JOIN bb_classes k ON k.booking_id = c.booking_id
    LEFT JOIN context x ON x.booking_id = c.booking_id
),
ba_rows AS (
    SELECT * FROM labelled WHERE is_broadcast = true AND category = 'after_adding'
),
ba_sets AS (
    SELECT booking_id, pf_elg_category, driver_id,
           list(DISTINCT coalesce(event_name, chr(0)) ORDER BY coalesce(event_name, chr(0))) AS names
    FROM ba_rows WHERE driver_id IS NOT NULL GROUP BY booking_id, pf_elg_category, driver_id
),
ba_classes AS (
    SELECT booking_id, pf_elg_category, CAST(count(*) AS BIGINT) AS drivers,
           CAST(count(*) FILTER (WHERE cls = 'both') AS BIGINT) AS c_both, CAST(count(*) FILTER (WHERE cls = 'none') AS BIGINT) AS c_none,
           CAST(count(*) FILTER (WHERE cls = 'only_booking_details_open') AS BIGINT) AS c_open, CAST(count(*) FILTER (WHERE cls = 'only_booking_impression') AS BIGINT) AS c_imp
    FROM (SELECT booking_id, pf_elg_category, CASE WHEN list_contains(names, 'booking_impression') AND list_contains(names, 'booking_details_open') THEN 'both'
                WHEN names = ['booking_impression'] THEN 'only_booking_impression'
                WHEN names = ['booking_details_open'] THEN 'only_booking_details_open'
                ELSE 'none' END AS cls FROM ba_sets)
    GROUP BY booking_id, pf_elg_category
),
ba_counts AS (
    SELECT booking_id, pf_elg_category,
           CAST(count(*) FILTER (WHERE event_name = 'booking_details_open') AS BIGINT) AS booking_details_open,
           CAST(count(*) FILTER (WHERE event_name = 'booking_impression') AS BIGINT) AS booking_impression,
           CAST(count(*) FILTER (WHERE event_name = 'booking_share') AS BIGINT) AS booking_share
    FROM ba_rows GROUP BY booking_id, pf_elg_category
),
ba AS (
    SELECT k.booking_id, k.pf_elg_category, k.c_none AS unique_driver_none,
           k.c_open AS unique_driver_booking_details_open, k.c_imp AS unique_driver_booking_impression,
           k.c_both AS unique_driver_both, c.booking_details_open, c.booking_impression, c.booking_share,
           x.created_at, x.cancelled_at, x.status, x.pickup_fare_additions, x.time_after_pickup_fare_added, x.time_cancelled_after_pickup_added, x.cancellation_reason
    FROM ba_classes k
    JOIN ba_counts c ON c.booking_id = k.booking_id AND c.pf_elg_category = k.pf_elg_category
    LEFT JOIN context x ON x.booking_id = k.booking_id
),
ranked AS (
SELECT 'non_broadcast_before' AS report, CAST(row_number() OVER (ORDER BY booking_id, CAST(NULL AS VARCHAR) NULLS FIRST) AS INTEGER) AS rank,
       booking_id, CAST(NULL AS VARCHAR) AS pf_elg_category, CAST(total_unique_drivers AS BIGINT) AS total_unique_drivers
FROM nbb
UNION ALL
SELECT 'non_broadcast_after' AS report, CAST(row_number() OVER (ORDER BY booking_id, pf_elg_category NULLS FIRST) AS INTEGER) AS rank,
       booking_id, pf_elg_category AS pf_elg_category, CAST(total_unique_drivers AS BIGINT) AS total_unique_drivers
FROM nba
UNION ALL
SELECT 'broadcast_before' AS report, CAST(row_number() OVER (ORDER BY booking_id, CAST(NULL AS VARCHAR) NULLS FIRST) AS INTEGER) AS rank,
       booking_id, CAST(NULL AS VARCHAR) AS pf_elg_category, CAST(total_unique_drivers AS BIGINT) AS total_unique_drivers
FROM bb
UNION ALL
SELECT 'broadcast_after' AS report, CAST(row_number() OVER (ORDER BY booking_id, pf_elg_category NULLS FIRST) AS INTEGER) AS rank,
       booking_id, pf_elg_category AS pf_elg_category, CAST(unique_driver_none + unique_driver_booking_details_open + unique_driver_booking_impression + unique_driver_both AS BIGINT) AS total_unique_drivers
FROM ba
)
SELECT * FROM ranked WHERE rank <= 5
