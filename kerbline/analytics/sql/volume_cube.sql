WITH requests AS (
    SELECT *, date_trunc('month', created_date)::DATE AS month
    FROM service_requests
    LEFT JOIN (SELECT unique_key, micros FROM (${functions/valid_closures})) USING (unique_key)
)
SELECT grouping(month, borough, complaint_type)::INT AS level, month, borough, complaint_type,
       count(*) AS complaint_count, count(micros) AS closures, median(micros) / 36e8 AS median_hours
FROM requests
GROUP BY CUBE (month, borough, complaint_type)
HAVING count(*) > 0
