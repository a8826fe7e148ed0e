-- Customers with fare-added bookings.
WITH per_user AS (
    SELECT b.user_id, count(*) AS bookings,
           count(*) FILTER (WHERE EXISTS (SELECT 1 FROM app_bookingmodificationlog l
                                          WHERE l.booking_id = b.id AND l.action = 'optional_fare')) AS fare_bookings
    FROM app_booking b GROUP BY 1
)
SELECT p.user_id, p.bookings, p.fare_bookings, p.fare_bookings / p.bookings AS fare_share, u.first_name, u.last_name
FROM per_user p LEFT JOIN auth_user u ON u.id = p.user_id WHERE p.fare_bookings > 0
