SELECT *
FROM request_feed
WHERE unique_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY arrival_id) = 1
