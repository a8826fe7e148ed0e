-- Driver sessions split at more than 30 minutes of silence.
WITH docs AS (SELECT DISTINCT ON (_id) * FROM booking_impression),
marked AS (
    SELECT driver_id, booking_id, event_time, _id,
           CASE WHEN lag(event_time) OVER w IS NULL
                  OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
    FROM docs WHERE driver_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW w AS (PARTITION BY driver_id ORDER BY event_time, _id)
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY driver_id ORDER BY event_time, _id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_number
    FROM marked
)
SELECT driver_id, CAST(session_number AS INTEGER) AS session_number, min(event_time) AS session_start,
       max(event_time) AS session_end, count(*) AS events, count(DISTINCT booking_id) AS bookings
FROM numbered GROUP BY 1, 2
