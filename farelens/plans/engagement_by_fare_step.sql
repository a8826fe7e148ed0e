-- Driver engagement of every booking while each of its fares was in force.
WITH raised AS (
    SELECT b.booking_id, l.created_at AS started_at,
           max(CASE WHEN l.new_value IS NULL THEN NULL
                    WHEN regexp_extract(l.new_value, '^ *([+-]?[0-9]+)', 1) = '' THEN 0
                    ELSE coalesce(try_cast(regexp_extract(l.new_value, '^ *([+-]?[0-9]+)', 1) AS BIGINT),
                                  CASE WHEN l.new_value LIKE '%-%' THEN -9223372036854775808
                                       ELSE 9223372036854775807 END) END) AS amount
    FROM app_bookingmodificationlog l JOIN app_booking b ON b.id = l.booking_id
    WHERE l.action = 'optional_fare'
    GROUP BY ALL
),
steps AS (
    SELECT booking_id, row_number() OVER (PARTITION BY booking_id ORDER BY started_at) AS step, started_at, amount
    FROM raised
    UNION ALL
    SELECT DISTINCT booking_id, 0, NULL::TIMESTAMP, NULL::BIGINT FROM raised
),
events AS (
    SELECT DISTINCT _id, booking_id, driver_id, event_name, event_time + INTERVAL 330 MINUTE AS at
    FROM booking_impression WHERE event_time IS NOT NULL
),
placed AS (
    SELECT e.*, (SELECT count(*) FROM raised r WHERE r.booking_id = e.booking_id AND r.started_at <= e.at) AS step
    FROM events e WHERE booking_id IN (SELECT booking_id FROM raised)
),
marked AS (
    SELECT *, min(step) OVER (PARTITION BY booking_id, driver_id) AS first_step FROM placed
)
SELECT s.booking_id, CAST(s.step AS INTEGER) AS step, s.started_at, s.amount, count(m._id) AS events,
       count(DISTINCT m.driver_id) AS drivers,
       count(DISTINCT m.driver_id) FILTER (m.event_name = 'booking_details_open') AS openers,
       count(DISTINCT m.driver_id) FILTER (m.step = m.first_step) AS new_drivers
FROM steps s LEFT JOIN marked m ON m.booking_id = s.booking_id AND m.step = s.step
GROUP BY ALL
