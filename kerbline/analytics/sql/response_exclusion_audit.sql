WITH classified AS (
    SELECT *, CASE WHEN created_date IS NULL THEN 'no_created'
                   WHEN closed_date IS NULL THEN 'no_closed'
                   WHEN closed_date < created_date THEN 'negative'
                   WHEN closed_date >= created_date + INTERVAL 30 DAY THEN 'too_long'
                   ELSE 'used' END AS class
    FROM service_requests
)
SELECT agency, count(*) AS requests, count(*) FILTER (class = 'no_created') AS no_created,
       count(*) FILTER (class = 'no_closed') AS no_closed, count(*) FILTER (class = 'negative') AS negative,
       count(*) FILTER (class = 'too_long') AS too_long, count(*) FILTER (class = 'used') AS used,
       count(*) FILTER (closed_date = created_date) AS instant,
       count(*) FILTER (status = 'Closed' AND closed_date IS NULL) AS closed_without_date,
       ((20000 * used + requests) // (2 * requests) / 100)::DECIMAL(12, 2) AS pct_used
FROM classified
GROUP BY agency
