WITH counts AS (SELECT created_date::DATE AS day, count(*) AS filed FROM service_requests GROUP BY ALL),
     days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM counts),
     series AS (SELECT day, coalesce(filed, 0) AS request_count FROM days LEFT JOIN counts USING (day))
SELECT this.day, this.request_count, median(other.request_count) AS expected
FROM series AS this
JOIN series AS other ON abs(other.day - this.day) BETWEEN 1 AND 14
GROUP BY this.day, this.request_count
HAVING this.request_count < expected / 2
