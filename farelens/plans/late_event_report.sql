-- Late and clock-ahead events per receive day.
WITH docs AS (SELECT DISTINCT ON (_id) * FROM booking_impression)
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS events,
       count(*) FILTER (WHERE event_time IS NULL) AS no_event_time,
       count(*) FILTER (WHERE received_at > event_time + INTERVAL 1 HOUR) AS late_1h,
       count(*) FILTER (WHERE event_time > received_at) AS clock_ahead,
       max(date_diff('microsecond', event_time, received_at) / 60000000.0) AS max_lateness_minutes
FROM docs GROUP BY 1
