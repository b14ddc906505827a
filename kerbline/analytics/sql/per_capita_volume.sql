WITH volume AS (SELECT * FROM (${analytics/monthly_volume}) SEMI JOIN boroughs USING (borough)),
     grid AS (SELECT *, unnest((SELECT list(DISTINCT month) FROM volume)) AS month FROM boroughs)
SELECT month, borough, coalesce(volume.complaint_count, 0) AS complaint_count, population,
       CASE WHEN population > 0 THEN 100000 * coalesce(volume.complaint_count, 0) / population END AS per_100k
FROM grid
LEFT JOIN volume USING (month, borough)
