-- Daily business figures per local pickup date.
WITH ch AS (SELECT booking_id AS id, max(additional_charge) AS charge FROM app_bookingfare GROUP BY 1),
inc AS (SELECT booking_id AS id, max(trip_incentive) AS incentive FROM settlements_driverearning GROUP BY 1)
SELECT CAST(b.pickup_datetime AS DATE) AS pickup_date, count(*) AS bookings,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM app_bookingmodificationlog l WHERE l.booking_id = b.id AND l.action = 'optional_fare')) AS fare_bookings,
       count(*) FILTER (WHERE b.driver_id IS NOT NULL) AS assigned,
       count(*) FILTER (WHERE b.status = 5) AS completed,
       count(*) FILTER (WHERE b.status = 6) AS cancelled,
       CAST(coalesce(sum(CASE WHEN b.status = 5 THEN 0.80 * ch.charge + inc.incentive END), 0) AS DECIMAL(26,4)) AS payout_to_drivers
FROM app_booking b LEFT JOIN ch ON ch.id = b.id LEFT JOIN inc ON inc.id = b.id
WHERE b.pickup_datetime IS NOT NULL GROUP BY 1
