WITH mix AS (
    SELECT borough, sum(complaint_count)::BIGINT AS requests, sum(sum(complaint_count)) OVER () AS city,
           coalesce(sum(complaint_count) FILTER (complaint_type = 'HEAT/HOT WATER'), 0) AS heat,
           first(complaint_type ORDER BY complaint_count DESC, complaint_type) FILTER (complaint_type <> '') AS top_type
    FROM (${analytics/borough_type_counts})
    GROUP BY borough
), medians AS (
    SELECT borough, (floor((median(micros) + 432e6) / 864e6) / 100)::DECIMAL(12, 2) AS median_days
    FROM (${functions/valid_closures})
    GROUP BY borough
), standouts AS (
    SELECT borough, first(complaint_type ORDER BY overrepresentation_ratio DESC, complaint_type) AS standout_type
    FROM (${analytics/borough_type_ratios})
    GROUP BY borough
)
SELECT borough, requests, ((20000 * requests + city) // (2 * city) / 100)::DECIMAL(12, 2) AS city_pct, top_type,
       ((20000 * heat + requests) // (2 * requests) / 100)::DECIMAL(12, 2) AS pct_heat, median_days, standout_type
FROM mix
LEFT JOIN medians USING (borough)
LEFT JOIN standouts USING (borough)
