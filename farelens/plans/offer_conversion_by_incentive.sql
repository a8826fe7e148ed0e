-- Offers, opens and assignments per incentive amount.
WITH docs AS (SELECT DISTINCT ON (_id) * FROM booking_impression),
inc AS (SELECT broadcast_booking_id AS id, max(incentive_amount) AS incentive_amount
            FROM dispatch_incentivebookingbroadcast GROUP BY 1)
SELECT i.incentive_amount, count(*) AS offers,
       count(*) FILTER (WHERE o.driver_id IS NOT NULL AND EXISTS (
           SELECT 1 FROM docs d WHERE d.booking_id = b.booking_id AND d.driver_id = o.driver_id
             AND d.event_name = 'booking_details_open' AND d.event_time + INTERVAL 330 MINUTE >= o.created_at)) AS opened,
       count(*) FILTER (WHERE o.driver_id = b.driver_id) AS assigned
FROM dispatch_broadcastbooking o LEFT JOIN app_booking b ON b.id = o.booking_id LEFT JOIN inc i ON i.id = o.id
GROUP BY 1
