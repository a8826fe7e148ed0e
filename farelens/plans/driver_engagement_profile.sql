-- Per driver: events, bookings seen and opened, activity span.
WITH docs AS (SELECT DISTINCT ON (_id) * FROM booking_impression)
SELECT driver_id, count(*) AS events,
       count(DISTINCT booking_id) FILTER (WHERE event_name = 'booking_impression') AS bookings_seen,
       count(DISTINCT booking_id) FILTER (WHERE event_name = 'booking_details_open') AS bookings_opened,
       CASE WHEN count(DISTINCT booking_id) FILTER (WHERE event_name = 'booking_impression') > 0
            THEN count(DISTINCT booking_id) FILTER (WHERE event_name = 'booking_details_open')
                 / count(DISTINCT booking_id) FILTER (WHERE event_name = 'booking_impression') END AS open_rate,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM docs WHERE driver_id IS NOT NULL GROUP BY driver_id
