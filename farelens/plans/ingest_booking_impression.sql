-- Clean event table: one row per document with shape and fare fields.
WITH docs AS (SELECT DISTINCT ON (_id) * FROM booking_impression),
safe_docs AS (
    SELECT *, CASE WHEN json_valid(meta_data) THEN meta_data END AS safe
    FROM docs
)
SELECT _id, booking_id, driver_id, event_name, event_time, meta_data, received_at, CASE WHEN meta_data IS NULL THEN 'null_field' WHEN safe IS NULL THEN 'invalid' ELSE CASE json_type(safe, '$')
             WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
             WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END END AS meta_shape,
       CASE WHEN safe IS NULL OR json_type(safe) <> 'OBJECT' THEN NULL
             WHEN json_type(safe, '$.pf') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(safe, '$.pf') AS DOUBLE)
             WHEN json_type(safe, '$.pf') = 'BOOLEAN' THEN CASE WHEN json_extract_string(safe, '$.pf') = 'true' THEN 1.0 ELSE 0.0 END
           END AS pf, CASE WHEN safe IS NULL OR json_type(safe) <> 'OBJECT' THEN NULL
             WHEN json_type(safe, '$.pf_elg') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(safe, '$.pf_elg') AS DOUBLE)
             WHEN json_type(safe, '$.pf_elg') = 'BOOLEAN' THEN CASE WHEN json_extract_string(safe, '$.pf_elg') = 'true' THEN 1.0 ELSE 0.0 END
           END AS pf_elg, CAST(event_time AS DATE) AS event_date
FROM safe_docs
