-- The replies that arrived with status 200 and hold valid JSON.
SELECT route, request_key, try_cast(response_body AS JSON) AS body
FROM spec_responses
WHERE http_status = 200 AND body IS NOT NULL
