WITH cells AS (
    SELECT unnest(['unique_key', 'created_date', 'closed_date', 'agency', 'complaint_type', 'descriptor',
                   'location_type', 'borough', 'incident_zip', 'status', 'latitude', 'longitude']) AS column_name,
           unnest(range(1, 13))::INT AS column_no,
           coalesce(unnest([unique_key, created_date, closed_date, agency, complaint_type, descriptor,
                            location_type, borough, incident_zip, status, latitude, longitude]), '') AS value
    FROM staged_rows
)
SELECT column_name, column_no, count(*) AS row_count,
       count(*) FILTER (regexp_full_match(value, '[\t-\r\x1C-\x1F\x{85}\pZ]*')) AS blank_count,
       max(length(value))::INT AS max_length
FROM cells
GROUP BY ALL
