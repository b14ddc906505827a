SELECT borough, count(*) FILTER (complaint_type = 'HEAT/HOT WATER') AS heat_cnt, count(*) AS total,
       ((20000 * heat_cnt + total) // (2 * total) / 100)::DECIMAL(12, 2) AS pct_heat
FROM (${functions/known_borough_requests})
GROUP BY borough
HAVING heat_cnt > 0
