SELECT * FROM service_requests
UNION ALL
SELECT * FROM (${plans/first_records_of_quarter}) ANTI JOIN service_requests USING (unique_key)
