WITH records AS (
    SELECT page_id, unique_key,
           unique_key NOT IN (SELECT unique_key FROM service_requests) AND unique_key IS NOT NULL
               AND row_number() OVER (PARTITION BY unique_key ORDER BY page_id, record_no) = 1 AS is_new
    FROM (${sources/typed_page_records})
), pages AS (
    SELECT page_id, run_id, CASE WHEN is_good THEN 'loaded' ELSE 'failed' END AS state,
           count(is_new) AS records, count(is_new) - count(unique_key) AS keyless,
           count(*) FILTER (is_new) AS inserted, count(unique_key) FILTER (NOT is_new) AS skipped
    FROM (${sources/checked_pages})
    LEFT JOIN records USING (page_id)
    GROUP BY ALL
)
SELECT *, (sum(records) OVER (PARTITION BY run_id ORDER BY page_id))::BIGINT AS run_total
FROM pages
