WITH steps AS (
    SELECT status AS from_status, lead(status) OVER in_order AS to_status,
           agency IS DISTINCT FROM lead(agency) OVER in_order AS agency_changed,
           epoch_us(valid_to) - epoch_us(valid_from) AS micros
    FROM (${plans/status_history})
    WINDOW in_order AS (PARTITION BY unique_key ORDER BY version)
)
SELECT from_status, to_status, agency_changed, count(*) AS transitions,
       median(micros) / 36e8 AS p50_hours, quantile_cont(micros, 0.9) / 36e8 AS p90_hours
FROM steps
WHERE micros IS NOT NULL
GROUP BY from_status, to_status, agency_changed
