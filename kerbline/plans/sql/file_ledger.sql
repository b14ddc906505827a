WITH raw AS (${sources/csv_records}),
     split AS (SELECT file_id, max(record_no) AS found FROM (${sources/split_csv_records}) GROUP BY ALL),
     keyed AS (SELECT file_id, count(unique_key) AS usable FROM (${operators/cleaned_rows}) GROUP BY ALL),
     new AS (SELECT file_id, count(*) AS added FROM (${plans/new_csv_records}) GROUP BY ALL)
SELECT file_id,
       CASE WHEN missing_columns = '' THEN 'loaded' ELSE 'refused' END AS state,
       CASE WHEN missing_columns = '' THEN found ELSE 0 END::BIGINT AS records,
       records - coalesce(usable, 0) AS rejected,
       coalesce(added, 0) AS inserted,
       coalesce(usable, 0) - inserted AS skipped,
       ((SELECT count(*) FROM service_requests) + sum(inserted) OVER (ORDER BY file_id))::BIGINT AS table_rows
FROM (${sources/csv_header_check})
LEFT JOIN split USING (file_id)
LEFT JOIN keyed USING (file_id)
LEFT JOIN new USING (file_id)
