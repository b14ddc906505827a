WITH counts AS (
    SELECT column_name, value, count(*) AS requests,
           lower(strip_accents(trim(regexp_replace(value, '[\t-\r\x{85}\pZ]+', ' ', 'g')))) AS folded
    FROM (UNPIVOT service_requests ON agency, complaint_type, location_type, borough, status
          INTO NAME column_name VALUE value)
    GROUP BY column_name, value
)
SELECT column_name, value, requests,
       first(value) OVER alike AS usual_value, first(requests) OVER alike AS usual_requests
FROM counts
WINDOW alike AS (PARTITION BY column_name, folded ORDER BY requests DESC, value)
QUALIFY value <> usual_value
