-- Cancelled bookings per fare flag and normalised reason.
WITH canc AS (
    SELECT booking_id, cancelled_at,
           nullif(regexp_replace(lower(trim(cancellation_reason, ' 	
')), '\s+', '_', 'g'), '') AS reason
    FROM app_cancellationlog
),
firsts AS (
    SELECT booking_id, reason FROM (
        SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY cancelled_at NULLS LAST, reason NULLS LAST) AS rn
        FROM canc) WHERE rn = 1
)
SELECT EXISTS (SELECT 1 FROM app_bookingmodificationlog l WHERE l.booking_id = b.id AND l.action = 'optional_fare') AS has_fare,
       f.reason, count(*) AS bookings
FROM app_booking b LEFT JOIN firsts f ON f.booking_id = b.id WHERE b.status = 6 GROUP BY 1, 2
