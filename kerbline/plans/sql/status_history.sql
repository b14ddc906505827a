WITH sightings AS (
    SELECT unique_key, observed_at, status, agency
    FROM request_feed
    WHERE unique_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key, observed_at ORDER BY arrival_id DESC) = 1
), flagged AS (
    SELECT *, row_number() OVER in_time = 1 OR status IS DISTINCT FROM lag(status) OVER in_time
              OR agency IS DISTINCT FROM lag(agency) OVER in_time AS starts
    FROM sightings
    WINDOW in_time AS (PARTITION BY unique_key ORDER BY observed_at)
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY unique_key ORDER BY observed_at))::INT AS version FROM flagged
)
SELECT unique_key, version, status, agency, min(observed_at) AS valid_from,
       lead(min(observed_at)) OVER (PARTITION BY unique_key ORDER BY version) AS valid_to, count(*) AS sightings
FROM numbered
GROUP BY unique_key, version, status, agency
