-- Weekly driver cohorts and their later activity.
WITH docs AS (SELECT DISTINCT ON (_id) * FROM booking_impression),
weeks AS (
    SELECT DISTINCT driver_id, CAST(date_trunc('week', event_time + INTERVAL 330 MINUTE) AS DATE) AS week
    FROM docs WHERE driver_id IS NOT NULL AND event_time IS NOT NULL
),
cohorts AS (SELECT driver_id, min(week) AS cohort_week FROM weeks GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, w.week) / 7 AS INTEGER) AS week_offset,
       s.cohort_size, count(*) AS active_drivers, count(*) / s.cohort_size AS retention
FROM weeks w JOIN cohorts c USING (driver_id) JOIN sizes s USING (cohort_week)
GROUP BY 1, 2, 3
