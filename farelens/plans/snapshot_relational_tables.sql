-- Rows and columns of each relational table, as its snapshot must hold them.
SELECT 'app_booking' AS table_name, count(*) AS rows, 10 AS columns FROM app_booking
UNION ALL SELECT 'app_bookingmodificationlog', count(*), 5 FROM app_bookingmodificationlog
UNION ALL SELECT 'app_bookingfare', count(*), 2 FROM app_bookingfare
UNION ALL SELECT 'app_bookingassigndetail', count(*), 2 FROM app_bookingassigndetail
UNION ALL SELECT 'settlements_driverearning', count(*), 2 FROM settlements_driverearning
UNION ALL SELECT 'auth_user', count(*), 3 FROM auth_user
UNION ALL SELECT 'app_cancellationlog', count(*), 3 FROM app_cancellationlog
UNION ALL SELECT 'app_bookingsummary', count(*), 2 FROM app_bookingsummary
UNION ALL SELECT 'dispatch_broadcastbooking', count(*), 4 FROM dispatch_broadcastbooking
UNION ALL SELECT 'dispatch_incentivebookingbroadcast', count(*), 3 FROM dispatch_incentivebookingbroadcast
