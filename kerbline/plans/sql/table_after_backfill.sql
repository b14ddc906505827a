WITH raw AS (${sources/page_records}),
exported AS (
    SELECT *, format('q{}_{}.csv', quarter(created_date), year(created_date)) AS source_file
    FROM (${operators/cleaned_rows})
    WHERE created_date BETWEEN TIMESTAMP '2023-10-01' AND TIMESTAMP '2024-07-01' - INTERVAL 1 SECOND
      AND created_date <= date_trunc('quarter', created_date) + INTERVAL 3 MONTH - INTERVAL 1 SECOND
)
SELECT *, NULL::VARCHAR AS source_file FROM service_requests
UNION ALL
SELECT * EXCLUDE (page_id, record_no)
FROM exported
ANTI JOIN service_requests USING (unique_key)
WHERE unique_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY source_file, page_id, record_no) = 1
