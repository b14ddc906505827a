WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, created_date) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM (${plans/first_sightings})
    WHERE created_date IS NOT NULL AND borough NOT IN ('', 'Unspecified')
)
SELECT window_start, borough, count(*) AS total, count(*) FILTER (complaint_type = 'HEAT/HOT WATER') AS heat_cnt,
       ((20000 * heat_cnt + total) // (2 * total) / 100)::DECIMAL(12, 2) AS pct_heat
FROM windowed
GROUP BY window_start, borough
