-- Completed trips and payouts per assigned driver.
WITH ch AS (SELECT booking_id AS id, max(additional_charge) AS charge FROM app_bookingfare GROUP BY 1),
inc AS (SELECT booking_id AS id, max(trip_incentive) AS incentive FROM settlements_driverearning GROUP BY 1)
SELECT b.driver_id, count(*) AS trips,
       CAST(coalesce(sum(0.80 * ch.charge), 0) AS DECIMAL(25,4)) AS fare_share_total,
       CAST(coalesce(sum(inc.incentive), 0) AS DECIMAL(22,2)) AS incentive_total
FROM app_booking b LEFT JOIN ch ON ch.id = b.id LEFT JOIN inc ON inc.id = b.id
WHERE b.status = 5 AND b.driver_id IS NOT NULL GROUP BY 1
