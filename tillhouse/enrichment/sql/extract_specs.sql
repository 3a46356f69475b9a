-- uses: empty_json
WITH chosen AS (
    SELECT doc_id, if((doc -> 'specs')::VARCHAR NOT IN (FROM empty_json), doc -> 'specs', doc) AS f
    FROM (SELECT doc_id, try_cast(raw_content AS JSON) AS doc FROM spec_documents)
), fields AS (
    SELECT *,
           CASE WHEN (f -> 'ram')::VARCHAR NOT IN (FROM empty_json) THEN f ->> 'ram' END AS ram,
           CASE WHEN (f -> 'storage_options')::VARCHAR NOT IN (FROM empty_json)
                    THEN f ->> 'storage_options'
                WHEN (f -> 'storage')::VARCHAR NOT IN (FROM empty_json) THEN f ->> 'storage'
           END AS storage,
           '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$' AS padding
    FROM chosen
)
SELECT doc_id,
       f ->> 'chipset' AS spec_chipset,
       regexp_replace(replace(ram, 'RAM', ''), padding, '', 'g') AS spec_ram,
       regexp_replace(replace(replace(storage, 'storage', ''), ', no card slot', ''), padding, '', 'g')
           AS spec_storage,
       f ->> 'display_size' AS spec_display,
       f ->> 'camera' AS spec_camera,
       f ->> 'battery' AS spec_battery
FROM fields
