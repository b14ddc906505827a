WITH pairs AS (
    SELECT incident_zip, complaint_type, count(*) AS complaint_count,
           sum(count(*)) OVER (PARTITION BY incident_zip) AS area,
           sum(count(*)) OVER (PARTITION BY complaint_type) AS kind, sum(count(*)) OVER () AS city
    FROM service_requests
    WHERE regexp_full_match(incident_zip, '[0-9]{5}')
    GROUP BY incident_zip, complaint_type
)
SELECT incident_zip, complaint_type, complaint_count,
       ((200 * complaint_count * city + area * kind) // (2 * area * kind) / 100)::DECIMAL(12, 2) AS ratio,
       (row_number() OVER (PARTITION BY incident_zip ORDER BY ratio DESC, complaint_type))::INT AS place
FROM pairs
WHERE complaint_type <> '' AND complaint_count >= 10
QUALIFY place <= 3
