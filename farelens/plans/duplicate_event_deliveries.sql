-- Documents delivered more than once.
SELECT _id, count(*) AS deliveries, min(booking_id) AS booking_id, min(received_at) AS received_at
FROM booking_impression GROUP BY _id HAVING count(*) > 1
