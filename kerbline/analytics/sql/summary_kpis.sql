SELECT count(*) AS total_requests,
       (SELECT count(DISTINCT borough) FROM (${functions/known_borough_requests})) AS borough_count,
       min(created_date) AS min_date, max(created_date) AS max_date
FROM service_requests
