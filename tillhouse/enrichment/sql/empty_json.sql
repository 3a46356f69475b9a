-- The JSON values that count as empty.
SELECT unnest(['null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}']) AS json
