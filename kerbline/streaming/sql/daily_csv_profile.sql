SELECT landed_at::DATE AS day, column_name, count(DISTINCT file_id) AS files, count(value) AS row_count,
       count(*) FILTER (is_blank) AS blank_count, max(length(value))::INT AS max_length
FROM (${quality/csv_cells})
WHERE column_no = list_position(header, column_name)
GROUP BY ALL
