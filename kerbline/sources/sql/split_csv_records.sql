-- Every record of every file as a list of fields, beside the file's header, which is record 0.
WITH files AS (
    SELECT file_id, landed_at,
           list_filter(regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])+'),
                       lambda line: line <> chr(13)) AS lines
    FROM csv_files
), records AS (
    SELECT file_id, landed_at, (generate_subscripts(lines, 1) - 1)::INT AS record_no,
           regexp_replace(unnest(lines), '\r$', '') AS text
    FROM files
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(text || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
    FROM records
)
SELECT split.*, first_record.fields AS header
FROM split
JOIN split AS first_record ON first_record.file_id = split.file_id AND first_record.record_no = 0
