WITH aged AS (
    SELECT agency, (SELECT max(created_date) FROM service_requests) AS cut_off, created_date, closed_date
    FROM service_requests
    WHERE coalesce(closed_date, created_date) >= created_date
), steps AS (
    SELECT agency, ((epoch_us(least(closed_date, cut_off)) - epoch_us(created_date)) // 86400000000)::INT AS age_days,
           count(*) AS ended, count(*) FILTER (closed_date <= cut_off) AS closed
    FROM aged
    GROUP BY ALL
), risks AS (
    SELECT agency, age_days, (sum(ended) OVER (PARTITION BY agency ORDER BY age_days DESC))::BIGINT AS at_risk, closed
    FROM steps
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY agency ORDER BY age_days) AS still_open
FROM risks
WHERE closed > 0
