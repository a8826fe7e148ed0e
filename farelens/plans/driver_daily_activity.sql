-- Per driver and local day with a trailing seven-day total.
WITH docs AS (SELECT DISTINCT ON (_id) * FROM booking_impression),
daily AS (
    SELECT driver_id, CAST(event_time + INTERVAL 330 MINUTE AS DATE) AS local_date, count(*) AS events,
           count(DISTINCT booking_id) AS bookings
    FROM docs WHERE driver_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
)
SELECT d.driver_id, d.local_date, d.events, d.bookings,
       CAST(sum(x.events) AS BIGINT) AS events_7d
FROM daily d JOIN daily x ON x.driver_id = d.driver_id AND x.local_date BETWEEN d.local_date - 6 AND d.local_date
GROUP BY 1, 2, 3, 4
