-- Per broadcast booking: whether and when an offered driver took it.
SELECT o.booking_id, min(o.created_at) AS first_broadcast_at, count(DISTINCT o.driver_id) AS offered_drivers,
       coalesce(bool_or(o.driver_id = b.driver_id), false) AS assigned_to_offered,
       date_diff('microsecond', min(o.created_at), (SELECT min(s.driver_assigned_at) FROM app_bookingsummary s WHERE s.booking_id = o.booking_id)) / 60000000.0 AS minutes_to_assign
FROM dispatch_broadcastbooking o JOIN app_booking b ON b.id = o.booking_id
GROUP BY o.booking_id
