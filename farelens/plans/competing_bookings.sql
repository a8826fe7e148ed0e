-- Bookings open to the same driver at the same time, by comparing all openings of each driver.
WITH closed AS (
    SELECT b.id AS booking_id, b.driver_id AS taker,
           least(b.pickup_datetime, (SELECT min(driver_assigned_at) FROM app_bookingsummary s WHERE s.booking_id = b.id),
                 (SELECT min(cancelled_at) FROM app_cancellationlog c WHERE c.booking_id = b.id)) AS closed_at
    FROM app_booking b
),
opening AS (
    SELECT o.booking_id, o.driver_id, c.taker, c.closed_at, min(o.created_at) AS opened_at
    FROM dispatch_broadcastbooking o JOIN closed c ON c.booking_id = o.booking_id
    WHERE o.driver_id IS NOT NULL GROUP BY ALL
    HAVING min(o.created_at) < c.closed_at
)
SELECT a.booking_id, count(DISTINCT a.driver_id) AS drivers,
       count(DISTINCT a.driver_id) FILTER (WHERE b.booking_id IS NOT NULL) AS contested_drivers,
       count(DISTINCT b.booking_id) AS rivals,
       count(DISTINCT a.driver_id) FILTER (WHERE b.taker = a.driver_id) AS lost_drivers
FROM opening a
LEFT JOIN opening b ON b.driver_id = a.driver_id AND b.booking_id <> a.booking_id
                   AND a.opened_at < b.closed_at AND b.opened_at < a.closed_at
GROUP BY a.booking_id
