-- The first API record of each key among those created in the first quarter of 2024.
SELECT * EXCLUDE (page_id, record_no)
FROM (${sources/typed_page_records})
WHERE unique_key IS NOT NULL AND created_date BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-03-31 23:59:59'
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY page_id, record_no) = 1
