WITH sightings AS (
    SELECT *, max(observed_at) OVER () AS clock,
           min(CASE WHEN status = 'Closed' THEN observed_at END) OVER (PARTITION BY unique_key) AS closed_seen
    FROM request_feed
)
SELECT unique_key, first(agency ORDER BY observed_at, arrival_id) AS agency,
       min(observed_at) AS first_seen, closed_seen,
       CASE WHEN closed_seen < first_seen + INTERVAL 30 DAY THEN 'closed'
            WHEN closed_seen IS NOT NULL THEN 'closed_late'
            WHEN clock >= first_seen + INTERVAL 30 DAY THEN 'overdue' ELSE 'pending' END AS outcome,
       count(*) FILTER (observed_at > closed_seen AND status <> 'Closed') > 0 AS reopened
FROM sightings
WHERE unique_key IS NOT NULL
GROUP BY unique_key, closed_seen, clock
