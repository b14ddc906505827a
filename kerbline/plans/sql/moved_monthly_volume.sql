WITH versions AS (
    SELECT created_date, borough, false AS is_new FROM service_requests
    UNION ALL
    SELECT created_date, borough, true FROM (${plans/merged_table})
)
SELECT date_trunc('month', created_date)::DATE AS month, borough,
       count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count, new_count - old_count AS delta
FROM versions
WHERE month IS NOT NULL AND borough <> ''
GROUP BY month, borough
HAVING delta <> 0
