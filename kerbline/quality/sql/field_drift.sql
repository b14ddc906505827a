WITH objects AS (${sources/page_objects}), runs AS (
    SELECT run_id, count(*) AS run_records,
           ['unique_key', 'created_date', 'closed_date', 'agency', 'complaint_type', 'descriptor',
            'location_type', 'borough', 'incident_zip', 'status', 'latitude', 'longitude'] AS expected
    FROM objects
    GROUP BY run_id
), mentions AS (
    SELECT run_id, unnest(json_keys(item)) AS field, unnest(json_type(item, '$.*')) AS kind FROM objects
    UNION ALL
    SELECT run_id, unnest(expected), NULL FROM runs
)
SELECT run_id, field, run_records, count(*) FILTER (kind <> 'NULL') AS present,
       count(*) FILTER (kind = 'NULL') AS explicit_nulls,
       CASE WHEN NOT list_contains(expected, field) THEN 'unexpected'
            WHEN present = 0 THEN 'absent' ELSE 'none' END AS drift
FROM mentions
JOIN runs USING (run_id)
GROUP BY run_id, field, run_records, expected
