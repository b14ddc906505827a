WITH counts AS (
    SELECT borough, created_date::DATE AS day, count(*) AS filed
    FROM (${functions/known_borough_requests})
    WHERE created_date IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT borough, unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM counts))::DATE AS day
    FROM (SELECT DISTINCT borough FROM counts)
), series AS (
    SELECT borough, day, coalesce(filed, 0) AS complaint_count, dayofweek(day) AS weekday,
           CASE WHEN count(*) OVER week = 7 THEN avg(coalesce(filed, 0)) OVER week END AS trend
    FROM grid
    LEFT JOIN counts USING (borough, day)
    WINDOW week AS (PARTITION BY borough ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
), effects AS (
    SELECT borough, weekday, avg(complaint_count - trend) AS effect FROM series GROUP BY ALL
), centred AS (
    SELECT borough, weekday, CASE WHEN count(effect) OVER whole = 7 THEN effect - avg(effect) OVER whole END AS season
    FROM effects
    WINDOW whole AS (PARTITION BY borough)
), parts AS (
    SELECT *, complaint_count - trend - season AS rest FROM series JOIN centred USING (borough, weekday)
)
SELECT borough, day, complaint_count, trend, CASE WHEN abs(season) <= 1e-9 THEN 0 ELSE season END AS seasonal,
       CASE WHEN abs(rest) <= 1e-9 THEN 0 ELSE rest END AS remainder
FROM parts
