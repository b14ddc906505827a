SELECT agency, complaint_type, count(*) AS closures, quantile_cont(micros, 0.5) / 36e8 AS p50_hours,
       quantile_cont(micros, 0.9) / 36e8 AS p90_hours, quantile_cont(micros, 0.99) / 36e8 AS p99_hours
FROM (${functions/valid_closures})
GROUP BY ALL
