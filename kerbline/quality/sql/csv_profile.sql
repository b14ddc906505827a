WITH raw AS (${sources/csv_records}),
     suspects AS (SELECT file_id, count(*) AS found FROM (${quality/suspect_rows}) GROUP BY ALL)
SELECT file_id, column_no, column_name, count(value) AS row_count, count(*) FILTER (is_blank) AS blank_count,
       max(length(value))::INT AS max_length, missing_columns = '' AS layout_ok,
       CASE WHEN missing_columns = '' THEN coalesce(found, 0) END AS suspect_rows
FROM (${quality/csv_cells})
JOIN (${sources/csv_header_check}) USING (file_id)
LEFT JOIN suspects USING (file_id)
GROUP BY ALL
