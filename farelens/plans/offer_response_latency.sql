-- First driver event at or after each offer.
WITH docs AS (SELECT DISTINCT ON (_id) * FROM booking_impression),
cand AS (
    SELECT o.id, d.event_time + INTERVAL 330 MINUTE AS seen_at, d._id, d.event_name
    FROM dispatch_broadcastbooking o
    JOIN app_booking b ON b.id = o.booking_id
    JOIN docs d ON d.booking_id = b.booking_id AND d.driver_id = o.driver_id
    WHERE d.event_time IS NOT NULL AND d.event_time + INTERVAL 330 MINUTE >= o.created_at
),
firsts AS (
    SELECT id, seen_at AS first_event_at, event_name AS first_event_name FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY seen_at, _id) AS rn FROM cand) WHERE rn = 1
)
SELECT o.id, o.booking_id, o.driver_id, o.created_at, f.first_event_at,
       date_diff('microsecond', o.created_at, f.first_event_at) / 60000000.0 AS minutes_to_first_event, f.first_event_name
FROM dispatch_broadcastbooking o LEFT JOIN firsts f USING (id)
