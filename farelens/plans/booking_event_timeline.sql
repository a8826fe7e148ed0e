-- First sight, open and accept click per booking.
WITH docs AS (SELECT DISTINCT ON (_id) * FROM booking_impression)
SELECT booking_id, first_impression_at, first_open_at, first_accept_click_at,
       date_diff('microsecond', first_impression_at, first_open_at) / 60000000.0 AS minutes_impression_to_open FROM (
    SELECT booking_id,
           min(event_time) FILTER (WHERE event_name = 'booking_impression') AS first_impression_at,
           min(event_time) FILTER (WHERE event_name = 'booking_details_open') AS first_open_at,
           min(event_time) FILTER (WHERE event_name = 'booking_accept_click') AS first_accept_click_at
    FROM docs WHERE event_time IS NOT NULL GROUP BY 1)
