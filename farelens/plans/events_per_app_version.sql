-- Events per app version and name, with rows lacking the fare key.
WITH docs AS (SELECT DISTINCT ON (_id) * FROM booking_impression),
safe_docs AS (
    SELECT *, CASE WHEN json_valid(meta_data) THEN meta_data END AS safe
    FROM docs
)
SELECT app_ver, event_name, count(*) AS events, count(*) FILTER (WHERE missing) AS fare_key_missing FROM (
    SELECT CASE WHEN json_type(safe) = 'OBJECT' AND json_type(safe, '$.app_ver') = 'VARCHAR'
                THEN json_extract_string(safe, '$.app_ver') END AS app_ver,
           event_name,
           coalesce(json_type(safe) <> 'OBJECT' OR json_type(safe, '$.pf') IS NULL, true) AS missing
    FROM safe_docs) GROUP BY 1, 2
