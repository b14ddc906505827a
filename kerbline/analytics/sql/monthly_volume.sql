SELECT month, borough, count(*) AS complaint_count
FROM (SELECT make_date(year(created_date), month(created_date), 1) AS month, borough FROM service_requests)
WHERE month IS NOT NULL AND length(borough) > 0
GROUP BY month, borough
