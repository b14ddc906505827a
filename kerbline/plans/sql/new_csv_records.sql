-- The CSV records that a load inserts.
WITH raw AS (${sources/csv_records})
SELECT *
FROM (${operators/cleaned_rows})
ANTI JOIN service_requests USING (unique_key)
WHERE unique_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY file_id, record_no) = 1
