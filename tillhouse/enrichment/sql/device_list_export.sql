-- uses: good_replies
WITH listed AS (
    SELECT request_key, unnest(items) AS record, generate_subscripts(items, 1) AS record_no
    FROM (SELECT request_key, body -> '$[*]' AS items FROM good_replies WHERE route = 'device_list')
), records AS (
    FROM listed QUALIFY bool_and(json_type(record) = 'OBJECT') OVER (PARTITION BY request_key)
), headed AS (
    SELECT *, first(json_keys(record)) OVER (ORDER BY request_key, record_no) AS header FROM records
), cells AS (
    SELECT *, unnest(header) AS column_name, generate_subscripts(header, 1) AS column_no
    FROM headed
    WHERE list_has_all(header, json_keys(record))
)
SELECT request_key, record_no::INT AS record_no, column_no::INT AS column_no, column_name,
       record ->> ('$."' || column_name || '"') AS cell
FROM cells
