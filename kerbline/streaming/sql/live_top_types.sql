SELECT borough, complaint_type, count(*) AS complaint_count,
       count(*) FILTER (status IS DISTINCT FROM 'Closed') AS open_count,
       (row_number() OVER (PARTITION BY borough ORDER BY complaint_count DESC, complaint_type))::INT AS place
FROM (${plans/latest_sightings})
WHERE borough NOT IN ('', 'Unspecified') AND complaint_type <> ''
GROUP BY borough, complaint_type
QUALIFY place <= 10
