-- Shares and ratios of the borough and type pairs with more than 500 requests.
WITH totals AS (
    SELECT borough, complaint_type, complaint_count AS pair, sum(pair) OVER (PARTITION BY borough) AS area,
           sum(pair) OVER (PARTITION BY complaint_type) AS kind, sum(pair) OVER () AS city
    FROM (${analytics/borough_type_counts})
)
SELECT borough, complaint_type,
       ((20000 * pair + area) // (2 * area) / 100)::DECIMAL(12, 2) AS borough_pct,
       ((20000 * kind + city) // (2 * city) / 100)::DECIMAL(12, 2) AS city_pct,
       ((200 * pair * city + area * kind) // (2 * area * kind) / 100)::DECIMAL(12, 2) AS overrepresentation_ratio
FROM totals
WHERE pair > 500 AND complaint_type IS NOT NULL
