WITH classified AS (
    SELECT *, landed_at::DATE AS load_day,
           unique_key IS NOT NULL AND unique_key NOT IN (SELECT unique_key FROM service_requests)
               AND row_number() OVER (PARTITION BY unique_key ORDER BY load_day, arrival_id) = 1 AS is_new
    FROM request_feed
), days AS (
    SELECT load_day, count(*) AS received, count(*) - count(unique_key) AS keyless,
           count(*) FILTER (is_new) AS inserted, count(unique_key) FILTER (NOT is_new) AS skipped,
           count(*) FILTER (is_new AND created_date < load_day - INTERVAL 1 DAY) AS backdated
    FROM classified
    GROUP BY load_day
)
SELECT *, ((SELECT count(*) FROM service_requests) + sum(inserted) OVER (ORDER BY load_day))::BIGINT AS table_rows
FROM days
