-- Requests whose borough is not null, '' or 'Unspecified'.
SELECT *
FROM service_requests
WHERE borough NOT IN ('', 'Unspecified')
