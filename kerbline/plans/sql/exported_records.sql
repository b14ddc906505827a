SELECT coalesce(COLUMNS(* EXCLUDE (page_id, record_no)), '')
FROM (${sources/page_records})
SEMI JOIN (
    SELECT page_id, record_no
    FROM (${sources/typed_page_records})
    WHERE created_date BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-03-31 23:59:59'
) USING (page_id, record_no)
