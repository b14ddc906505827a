SELECT * EXCLUDE (arrival_id, landed_at, observed_at), observed_at, arrival_id
FROM request_feed
WHERE unique_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY observed_at DESC, arrival_id DESC) = 1
