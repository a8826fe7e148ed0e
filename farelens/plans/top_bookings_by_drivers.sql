-- The 20 bookings seen by the most distinct drivers.
WITH docs AS (SELECT DISTINCT ON (_id) * FROM booking_impression)
SELECT CAST(row_number() OVER (ORDER BY drivers DESC, events DESC, booking_id) AS INTEGER) AS rank,
       booking_id, drivers, events FROM (
    SELECT booking_id, count(DISTINCT driver_id) AS drivers, count(*) AS events FROM docs GROUP BY 1)
ORDER BY rank LIMIT 20
