-- Driver and booking pairs whose eligibility flag flips.
WITH docs AS (SELECT DISTINCT ON (_id) * FROM booking_impression),
safe_docs AS (
    SELECT *, CASE WHEN json_valid(meta_data) THEN meta_data END AS safe
    FROM docs
)
SELECT booking_id, driver_id, count(*) FILTER (WHERE elg) AS eligible_events,
       count(*) FILTER (WHERE NOT elg) AS ineligible_events FROM (
    SELECT booking_id, driver_id, coalesce(CASE WHEN safe IS NULL OR json_type(safe) <> 'OBJECT' THEN NULL
             WHEN json_type(safe, '$.pf_elg') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(safe, '$.pf_elg') AS DOUBLE)
             WHEN json_type(safe, '$.pf_elg') = 'BOOLEAN' THEN CASE WHEN json_extract_string(safe, '$.pf_elg') = 'true' THEN 1.0 ELSE 0.0 END
           END = 1, false) AS elg
    FROM safe_docs WHERE driver_id IS NOT NULL AND json_type(safe) = 'OBJECT')
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE elg) > 0 AND count(*) FILTER (WHERE NOT elg) > 0
