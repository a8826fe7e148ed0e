-- Event names with volume, drivers and first and last sighting.
WITH docs AS (SELECT DISTINCT ON (_id) * FROM booking_impression)
SELECT event_name, count(*) AS events, count(DISTINCT driver_id) AS drivers,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM docs GROUP BY event_name
