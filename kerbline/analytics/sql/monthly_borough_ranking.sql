WITH counts AS (
    SELECT date_trunc('month', created_date)::DATE AS month, borough, count(*) AS complaint_count,
           count(*) FILTER (complaint_type = 'HEAT/HOT WATER') AS heat
    FROM (${functions/known_borough_requests})
    WHERE created_date IS NOT NULL
    GROUP BY ALL
), earlier AS (
    SELECT (month + INTERVAL 1 MONTH)::DATE AS month, borough, complaint_count AS before FROM counts
), totals AS (
    SELECT month, sum(complaint_count) AS city FROM counts GROUP BY month
)
SELECT month, borough, complaint_count,
       (rank() OVER (PARTITION BY month ORDER BY complaint_count DESC))::INT AS volume_rank,
       ((20000 * complaint_count + city) // (2 * city) / 100)::DECIMAL(12, 2) AS month_pct,
       complaint_count - before AS change,
       ((20000 * heat + complaint_count) // (2 * complaint_count) / 100)::DECIMAL(12, 2) AS pct_heat
FROM counts
JOIN totals USING (month)
LEFT JOIN earlier USING (month, borough)
