-- One row per record and header position; the value is null on the header's own row.
SELECT file_id, landed_at, record_no, header, column_no, header[column_no] AS column_name,
       CASE WHEN record_no > 0 THEN coalesce(fields[column_no], '') END AS value,
       regexp_full_match(value, '[\t-\r\x{85}\pZ]*') AS is_blank
FROM (SELECT *, generate_subscripts(header, 1)::INT AS column_no FROM (${sources/split_csv_records}))
WHERE len(fields) <= len(header)
