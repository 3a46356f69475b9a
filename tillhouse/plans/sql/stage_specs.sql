-- uses: empty_json
WITH current_file AS (
    SELECT coalesce(max(file_name) FILTER (file_name GLOB 'keyed_specs*.json'),
                    max(file_name) FILTER (file_name GLOB 'search_specs*.json')) AS file_name
    FROM spec_documents
), parsed AS (
    SELECT *, try_cast(raw_content AS JSON) AS doc
    FROM spec_documents JOIN current_file USING (file_name)
)
SELECT doc_id,
       CASE WHEN (doc -> 'csv_product_name_reference')::VARCHAR NOT IN (FROM empty_json)
                THEN doc ->> 'csv_product_name_reference'
            WHEN (doc -> 'csv_product_name')::VARCHAR NOT IN (FROM empty_json)
                THEN doc ->> 'csv_product_name'
            ELSE 'Unknown' END AS csv_product_name,
       raw_content
FROM parsed
