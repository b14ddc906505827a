WITH latest AS (SELECT * EXCLUDE (observed_at, arrival_id) FROM (${plans/latest_sightings}))
SELECT *, CASE WHEN unique_key NOT IN (SELECT unique_key FROM service_requests) THEN 'inserted'
               WHEN unique_key IN (SELECT unique_key FROM (FROM latest EXCEPT FROM service_requests)) THEN 'updated'
               ELSE 'unchanged' END AS change
FROM latest
UNION ALL
SELECT *, 'unchanged' FROM service_requests ANTI JOIN latest USING (unique_key)
