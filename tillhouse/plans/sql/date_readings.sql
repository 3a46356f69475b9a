-- Every distinct date text with the day it means, and with its month-first reading.
WITH texts AS (
    SELECT sale_date AS raw FROM feed_sales UNION SELECT claim_date FROM feed_warranty
), bare AS (
    SELECT raw, regexp_replace(trim(raw, ' '), '[ T]\d\d:\d\d(:\d\d)?$', '') AS spelled,
           translate(spelled, '/.', '--') AS dashed
    FROM texts
), readings AS (
    SELECT raw,
           CASE WHEN dashed SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN try_strptime(dashed, '%Y-%m-%d')
                WHEN dashed SIMILAR TO '\d\d?-\d\d?-\d{4}' THEN try_strptime(dashed, '%d-%m-%Y')
                WHEN spelled SIMILAR TO '\d{8}' THEN try_strptime(spelled, '%Y%m%d')
                WHEN spelled SIMILAR TO '\d\d? [A-Za-z]{3} \d{4}' THEN try_strptime(spelled, '%d %b %Y')
           END::DATE AS preferred,
           CASE WHEN dashed SIMILAR TO '\d\d?-\d\d?-\d{4}' THEN try_strptime(dashed, '%m-%d-%Y')
           END::DATE AS month_first
    FROM bare
)
SELECT raw, coalesce(preferred, month_first) AS day, month_first
FROM readings
WHERE year(day) BETWEEN 1900 AND 2099
