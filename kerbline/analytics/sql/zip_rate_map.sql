SELECT zip, zip_areas.borough, population, count(unique_key) AS complaint_count,
       CASE WHEN population > 0 THEN 1000 * complaint_count / population END AS per_1000,
       ((20000 * count(*) FILTER (complaint_type = 'HEAT/HOT WATER') + complaint_count)
           // (2 * nullif(complaint_count, 0)) / 100)::DECIMAL(12, 2) AS pct_heat
FROM zip_areas
LEFT JOIN service_requests ON incident_zip = zip
GROUP BY zip, zip_areas.borough, population
