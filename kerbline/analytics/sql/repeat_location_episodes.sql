WITH flagged AS (
    SELECT *, coalesce(created_date > lag(created_date) OVER site + INTERVAL 7 DAY, true) AS starts,
           lag(closed_date) OVER site BETWEEN lag(created_date) OVER site AND created_date AS follows_closure
    FROM (${analytics/placed_reports})
    WINDOW site AS (PARTITION BY latitude, longitude, complaint_type ORDER BY created_date, unique_key)
), numbered AS (
    SELECT *, sum(starts::INT) OVER site AS episode
    FROM flagged
    WINDOW site AS (PARTITION BY latitude, longitude, complaint_type ORDER BY created_date, unique_key)
)
SELECT min(unique_key) FILTER (starts) AS first_key, latitude, longitude, complaint_type,
       min(created_date) AS first_created, max(created_date) AS last_created, count(*) AS requests,
       count(*) FILTER (follows_closure AND NOT starts) AS returns
FROM numbered
GROUP BY latitude, longitude, complaint_type, episode
HAVING requests > 1
