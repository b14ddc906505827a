SELECT borough, complaint_type, count(*) AS complaint_count
FROM (${functions/known_borough_requests})
GROUP BY ALL
