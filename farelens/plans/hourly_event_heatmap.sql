-- Events and drivers by local weekday and hour per event name.
WITH docs AS (SELECT DISTINCT ON (_id) * FROM booking_impression)
SELECT CAST(isodow(event_time + INTERVAL 330 MINUTE) AS INTEGER) AS weekday, CAST(hour(event_time + INTERVAL 330 MINUTE) AS INTEGER) AS hour,
       event_name, count(*) AS events, count(DISTINCT driver_id) AS drivers
FROM docs WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
