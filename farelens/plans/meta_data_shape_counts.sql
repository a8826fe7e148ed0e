-- Metadata shapes and fare key kinds.
WITH docs AS (SELECT DISTINCT ON (_id) * FROM booking_impression),
safe_docs AS (
    SELECT *, CASE WHEN json_valid(meta_data) THEN meta_data END AS safe
    FROM docs
)
SELECT meta_shape, pf_kind, pf_elg_kind, count(*) AS events FROM (
    SELECT CASE WHEN meta_data IS NULL THEN 'null_field' WHEN safe IS NULL THEN 'invalid' ELSE CASE json_type(safe, '$')
             WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
             WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END END AS meta_shape, CASE WHEN json_type(safe) <> 'OBJECT' OR safe IS NULL THEN NULL
             WHEN json_type(safe, '$.pf') IS NULL THEN 'absent' ELSE CASE json_type(safe, '$.pf')
             WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
             WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END END AS pf_kind, CASE WHEN json_type(safe) <> 'OBJECT' OR safe IS NULL THEN NULL
             WHEN json_type(safe, '$.pf_elg') IS NULL THEN 'absent' ELSE CASE json_type(safe, '$.pf_elg')
             WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
             WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END END AS pf_elg_kind
    FROM safe_docs) GROUP BY 1, 2, 3
