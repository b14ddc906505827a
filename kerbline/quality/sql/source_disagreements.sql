WITH source AS (
    SELECT *
    FROM (${sources/typed_page_records})
    WHERE unique_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY page_id DESC, record_no DESC) = 1
), compared AS (
    SELECT coalesce(s.unique_key, t.unique_key) AS unique_key,
           CASE WHEN t.unique_key IS NULL THEN 'missing_in_table'
                WHEN s.unique_key IS NULL THEN 'missing_in_source' ELSE 'different' END AS finding,
           CASE WHEN s.unique_key = t.unique_key THEN concat_ws(',',
               CASE WHEN s.created_date IS DISTINCT FROM t.created_date THEN 'created_date' END,
               CASE WHEN s.closed_date IS DISTINCT FROM t.closed_date THEN 'closed_date' END,
               CASE WHEN s.agency IS DISTINCT FROM t.agency THEN 'agency' END,
               CASE WHEN s.complaint_type IS DISTINCT FROM t.complaint_type THEN 'complaint_type' END,
               CASE WHEN s.descriptor IS DISTINCT FROM t.descriptor THEN 'descriptor' END,
               CASE WHEN s.location_type IS DISTINCT FROM t.location_type THEN 'location_type' END,
               CASE WHEN s.borough IS DISTINCT FROM t.borough THEN 'borough' END,
               CASE WHEN s.incident_zip IS DISTINCT FROM t.incident_zip THEN 'incident_zip' END,
               CASE WHEN s.status IS DISTINCT FROM t.status THEN 'status' END,
               CASE WHEN s.latitude IS DISTINCT FROM t.latitude THEN 'latitude' END,
               CASE WHEN s.longitude IS DISTINCT FROM t.longitude THEN 'longitude' END) END AS differing_columns
    FROM source AS s
    FULL JOIN service_requests AS t ON s.unique_key = t.unique_key
    WHERE '2024-01' IN (strftime(s.created_date, '%Y-%m'), strftime(t.created_date, '%Y-%m'))
)
SELECT * FROM compared WHERE differing_columns IS DISTINCT FROM ''
