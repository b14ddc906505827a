WITH points AS (${functions/located_requests}), edges AS (
    SELECT zip, borough, unnest(boundary) AS a, unnest(boundary[2:] || boundary[:1]) AS b
    FROM zip_areas
    WHERE len(boundary) >= 3
      AND len(list_filter(boundary, lambda corner: isfinite(corner.latitude + corner.longitude))) = len(boundary)
), containing AS (
    SELECT unique_key, zip AS area_zip, edges.borough AS area_borough
    FROM points
    JOIN edges ON latitude >= least(a.latitude, b.latitude) AND latitude < greatest(a.latitude, b.latitude)
    WHERE longitude < (b.longitude - a.longitude) * (latitude - a.latitude) / (b.latitude - a.latitude) + a.longitude
    GROUP BY unique_key, zip, edges.borough
    HAVING count(*) % 2 = 1
    QUALIFY zip = min(zip) OVER (PARTITION BY unique_key)
)
SELECT unique_key, area_zip, area_borough,
       CASE WHEN area_zip IS NULL THEN 'outside'
            WHEN coalesce(borough, '') IN ('', 'Unspecified') THEN 'filled'
            WHEN borough = area_borough THEN 'agrees' ELSE 'conflicts' END AS finding
FROM points
LEFT JOIN containing USING (unique_key)
