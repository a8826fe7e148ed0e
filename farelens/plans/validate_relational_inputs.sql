-- Violations per relational input check.
SELECT 'app_booking' AS table_name, 'duplicate_id' AS check_name,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS violations
FROM (SELECT count(*) AS n FROM app_booking GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'app_booking', 'duplicate_code', CAST(coalesce(sum(n), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM app_booking GROUP BY booking_id HAVING count(*) > 1)
UNION ALL
SELECT 'app_booking', 'null_pickup', count(*) FROM app_booking WHERE pickup_datetime IS NULL
UNION ALL
SELECT 'app_booking', 'unknown_user', count(*) FROM app_booking b
WHERE NOT EXISTS (SELECT 1 FROM auth_user u WHERE u.id = b.user_id)
UNION ALL
SELECT 'app_bookingmodificationlog', 'orphan_booking', count(*) FROM app_bookingmodificationlog c
WHERE NOT EXISTS (SELECT 1 FROM app_booking b WHERE b.id = c.booking_id)
UNION ALL
SELECT 'app_bookingfare', 'orphan_booking', count(*) FROM app_bookingfare c
WHERE NOT EXISTS (SELECT 1 FROM app_booking b WHERE b.id = c.booking_id)
UNION ALL
SELECT 'app_bookingassigndetail', 'orphan_booking', count(*) FROM app_bookingassigndetail c
WHERE NOT EXISTS (SELECT 1 FROM app_booking b WHERE b.id = c.booking_id)
UNION ALL
SELECT 'settlements_driverearning', 'orphan_booking', count(*) FROM settlements_driverearning c
WHERE NOT EXISTS (SELECT 1 FROM app_booking b WHERE b.id = c.booking_id)
UNION ALL
SELECT 'app_cancellationlog', 'orphan_booking', count(*) FROM app_cancellationlog c
WHERE NOT EXISTS (SELECT 1 FROM app_booking b WHERE b.id = c.booking_id)
UNION ALL
SELECT 'app_bookingsummary', 'orphan_booking', count(*) FROM app_bookingsummary c
WHERE NOT EXISTS (SELECT 1 FROM app_booking b WHERE b.id = c.booking_id)
UNION ALL
SELECT 'dispatch_broadcastbooking', 'orphan_booking', count(*) FROM dispatch_broadcastbooking c
WHERE NOT EXISTS (SELECT 1 FROM app_booking b WHERE b.id = c.booking_id)
UNION ALL
SELECT 'dispatch_incentivebookingbroadcast', 'orphan_offer', count(*) FROM dispatch_incentivebookingbroadcast i
WHERE NOT EXISTS (SELECT 1 FROM dispatch_broadcastbooking o WHERE o.id = i.broadcast_booking_id)
UNION ALL
SELECT 'app_bookingmodificationlog', 'unparseable_fare', count(*) FROM app_bookingmodificationlog
WHERE action = 'optional_fare'
  AND (new_value IS NULL OR NOT regexp_full_match(new_value, ' *[+-]?[0-9]+(\.[0-9]+)?'))
