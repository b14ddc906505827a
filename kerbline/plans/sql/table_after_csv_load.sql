SELECT * FROM service_requests
UNION ALL
SELECT * EXCLUDE (file_id, record_no) FROM (${plans/new_csv_records})
