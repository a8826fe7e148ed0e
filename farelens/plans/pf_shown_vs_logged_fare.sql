-- Largest fare shown to drivers against the largest fare logged.
WITH logged AS (
    SELECT booking_id AS id, max(CASE WHEN new_value IS NULL THEN NULL WHEN regexp_extract(new_value, '^ *([+-]?[0-9]+)', 1) = '' THEN 0
             ELSE coalesce(try_cast(regexp_extract(new_value, '^ *([+-]?[0-9]+)', 1) AS BIGINT),
                           CASE WHEN starts_with(regexp_extract(new_value, '^ *([+-]?[0-9]+)', 1), '-') THEN -9223372036854775808 ELSE 9223372036854775807 END) END) AS logged_max
    FROM app_bookingmodificationlog WHERE action = 'optional_fare' GROUP BY 1
),
docs AS (
    SELECT DISTINCT ON (_id) *, CASE WHEN json_valid(meta_data) THEN meta_data END AS safe FROM booking_impression
),
shown AS (
    SELECT booking_id,
           max(CASE WHEN json_type(safe) = 'OBJECT' AND json_type(safe, '$.pf') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN CAST(json_extract_string(safe, '$.pf') AS DOUBLE) END) AS shown_max
    FROM docs GROUP BY 1
)
SELECT b.booking_id, l.logged_max, s.shown_max,
       coalesce(s.shown_max <> CAST(l.logged_max AS DOUBLE), false) AS mismatch
FROM app_booking b JOIN logged l ON l.id = b.id JOIN shown s ON s.booking_id = b.booking_id
