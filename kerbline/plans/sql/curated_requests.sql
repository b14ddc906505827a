-- The curated table, given the result of repairing the staged rows as a relation named repaired_rows.
WITH raw AS (SELECT * FROM repaired_rows WHERE repair <> 'unresolved'),
combined AS MATERIALIZED (
    SELECT *, 'stored' AS origin FROM service_requests
    UNION ALL
    SELECT * EXCLUDE (row_no)
    FROM (${operators/cleaned_rows})
    ANTI JOIN service_requests USING (unique_key)
    WHERE unique_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY row_no) = 1
),
areas AS (WITH service_requests AS (FROM combined) FROM (${analytics/zip_area_of_request})),
incidents AS (WITH service_requests AS (FROM combined) FROM (${analytics/incident_clusters}))
SELECT combined.* REPLACE (CASE WHEN finding = 'filled' THEN area_borough ELSE borough END AS borough),
       coalesce(finding = 'filled', false) AS borough_filled,
       coalesce(incident_key, unique_key) AS incident_key
FROM combined
LEFT JOIN areas USING (unique_key)
LEFT JOIN incidents USING (unique_key)
