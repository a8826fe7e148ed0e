-- Incentive money per city and broadcast day.
SELECT b.city_id, CAST(o.created_at AS DATE) AS broadcast_date, count(*) AS incentive_rows,
       count(DISTINCT o.id) AS offers, CAST(coalesce(sum(i.incentive_amount), 0) AS DECIMAL(22,2)) AS incentive_total
FROM dispatch_incentivebookingbroadcast i
JOIN dispatch_broadcastbooking o ON o.id = i.broadcast_booking_id
JOIN app_booking b ON b.id = o.booking_id
GROUP BY 1, 2
