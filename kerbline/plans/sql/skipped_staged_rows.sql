WITH classified AS (
    SELECT row_no, staged_rows.unique_key AS raw_key, cleaned.unique_key,
           min(row_no) OVER (PARTITION BY cleaned.unique_key) AS first_row_no,
           CASE WHEN replace(coalesce(raw_key, ''), ' ', '') = '' THEN 'no_key'
                WHEN cleaned.unique_key IS NULL THEN 'bad_key'
                WHEN cleaned.unique_key IN (SELECT unique_key FROM service_requests) THEN 'already_stored'
                WHEN row_no > first_row_no THEN 'repeat' END AS reason
    FROM staged_rows
    JOIN (${operators/clean_staged_rows}) AS cleaned USING (row_no)
)
SELECT row_no, raw_key, unique_key, reason, CASE WHEN reason = 'repeat' THEN first_row_no END AS kept_row_no
FROM classified
WHERE reason IS NOT NULL
