SELECT * EXCLUDE (row_no)
FROM (${operators/clean_staged_rows})
WHERE unique_key IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY unique_key)
