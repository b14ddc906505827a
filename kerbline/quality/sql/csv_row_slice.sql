SELECT file_id, record_no, len(fields)::INT AS field_count, len(header)::INT AS column_count, text
FROM (${sources/split_csv_records})
WHERE record_no BETWEEN 11 AND 20
