WITH objects AS (
    SELECT file_name, doc, count(*) OVER (PARTITION BY file_name) AS in_file
    FROM (SELECT file_name, try_cast(raw_content AS JSON) AS doc FROM spec_documents)
    WHERE json_type(doc) = 'OBJECT'
), places AS (
    SELECT file_name, in_file, 'root' AS place, doc FROM objects
    UNION ALL SELECT file_name, in_file, 'specs', doc -> 'specs' FROM objects
), fields AS (
    SELECT *, lower(json_type(doc, '$."' || field || '"')) AS stored_type
    FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS field FROM places)
)
SELECT file_name, place, field,
       CASE WHEN stored_type IN ('bigint', 'ubigint', 'double') THEN 'number'
            WHEN stored_type = 'varchar' THEN 'string' ELSE stored_type END AS json_type,
       count(*) AS documents, count(*) / any_value(in_file) AS share
FROM fields
GROUP BY ALL
