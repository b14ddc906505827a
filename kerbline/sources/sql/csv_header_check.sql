WITH headers AS (
    SELECT file_id, coalesce(header, []) AS names,
           ['unique_key', 'created_date', 'closed_date', 'agency', 'complaint_type', 'descriptor',
            'location_type', 'borough', 'incident_zip', 'status', 'latitude', 'longitude'] AS expected
    FROM csv_files
    LEFT JOIN (SELECT * FROM (${sources/split_csv_records}) WHERE record_no = 0) USING (file_id)
)
SELECT file_id, len(names)::INT AS column_count,
       coalesce(array_to_string(list_filter(expected, lambda name: NOT list_contains(names, name)), ','), '')
           AS missing_columns,
       coalesce(array_to_string(list_filter(names, lambda name: NOT list_contains(expected, name)), ','), '')
           AS extra_columns,
       CASE WHEN len(names) = 0 THEN 'empty'
            WHEN NOT list_has_all(names, expected) THEN 'incomplete'
            WHEN names = expected THEN 'standard'
            ELSE 'conformable' END AS verdict
FROM headers
