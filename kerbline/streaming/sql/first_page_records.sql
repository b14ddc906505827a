SELECT * EXCLUDE (page_id, record_no), page_id
FROM (${sources/typed_page_records})
WHERE unique_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY page_id, record_no) = 1
