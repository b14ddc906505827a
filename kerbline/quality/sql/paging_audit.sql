WITH pages AS (${sources/checked_pages}), chosen AS (
    SELECT run_id, page_offset, min(page_id) AS page_id FROM pages WHERE is_good GROUP BY ALL
), found AS (
    SELECT run_id, record_no, unique_key, count(DISTINCT page_offset) OVER (PARTITION BY run_id, unique_key) AS offsets
    FROM chosen
    LEFT JOIN (${sources/typed_page_records}) USING (page_id)
), runs AS (
    SELECT run_id, count(*) AS attempts, count(*) FILTER (NOT is_good) AS failed_attempts,
           count(DISTINCT page_offset) - count(DISTINCT page_offset) FILTER (is_good) AS lost_offsets
    FROM pages
    GROUP BY run_id
)
SELECT run_id, attempts, failed_attempts, lost_offsets, count(record_no) AS records,
       count(DISTINCT unique_key) AS distinct_keys, count(DISTINCT unique_key) FILTER (offsets > 1) AS overlap_keys,
       count(offsets) > count(record_no) AS reached_end
FROM runs
LEFT JOIN found USING (run_id)
GROUP BY ALL
