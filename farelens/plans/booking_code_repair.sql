-- Event codes without a booking, compared with every booking code.
WITH docs AS (SELECT DISTINCT _id, booking_id FROM booking_impression),
typed AS (SELECT booking_id, count(*) AS events, upper(trim(booking_id, ' 	
')) AS clean FROM docs WHERE booking_id NOT IN (SELECT booking_id FROM app_booking) GROUP BY booking_id),
near AS (SELECT t.booking_id, b.booking_id AS known, levenshtein(t.clean, b.booking_id) AS edits
         FROM typed t JOIN app_booking b ON levenshtein(t.clean, b.booking_id) <= 1),
best AS (SELECT booking_id, edits, count(*) AS candidates, min(known) AS known FROM near n
         WHERE edits = (SELECT min(edits) FROM near m WHERE m.booking_id = n.booking_id) GROUP BY booking_id, edits)
SELECT t.booking_id, t.events, b.edits, coalesce(b.candidates, 0) AS candidates,
       CASE WHEN b.candidates = 1 THEN b.known END AS repaired_code
FROM typed t LEFT JOIN best b ON b.booking_id = t.booking_id
