WITH sightings AS (
    SELECT arrival_id, observed_at, landed_at, epoch_us(landed_at) - epoch_us(observed_at) AS delay, count(*) AS copies
    FROM request_feed
    GROUP BY ALL
)
SELECT observed_at::DATE AS day, count(*) AS sightings, count(*) FILTER (delay <= 3600000000) AS on_time,
       count(*) FILTER (delay > 3600000000 AND delay <= 86400000000) AS delayed,
       count(*) FILTER (delay > 86400000000) AS late, sum(copies - 1)::BIGINT AS redelivered,
       max(landed_at) AS complete_at
FROM sightings
GROUP BY day
