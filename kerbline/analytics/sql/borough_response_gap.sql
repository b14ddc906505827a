WITH used AS (
    SELECT *, median(micros) OVER (PARTITION BY complaint_type) AS city
    FROM (${functions/valid_closures})
    WHERE borough NOT IN ('', 'Unspecified') AND complaint_type <> ''
)
SELECT borough, complaint_type, count(*) AS closures, median(micros) / 36e8 AS borough_hours, city / 36e8 AS city_hours,
       (median(micros) - city) / 36e8 AS gap_hours, count(*) FILTER (micros > city) AS slower_than_city
FROM used
GROUP BY borough, complaint_type, city
