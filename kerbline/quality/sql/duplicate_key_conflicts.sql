SELECT unique_key, count(*) AS copies,
       count(DISTINCT (created_date, closed_date, agency, complaint_type, descriptor, location_type,
                       borough, incident_zip, status, latitude, longitude)) AS versions,
       min(row_no) AS first_row_no, max(row_no) AS last_row_no,
       first(closed_date ORDER BY row_no) IS NULL AND count(closed_date) > 0 AS closure_lost
FROM (${operators/clean_staged_rows})
WHERE unique_key IS NOT NULL
GROUP BY unique_key
HAVING copies > 1
