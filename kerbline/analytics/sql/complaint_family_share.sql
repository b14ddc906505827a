WITH used AS (
    SELECT *, split_part(complaint_type, ' - ', 1) AS family,
           count(*) OVER (PARTITION BY borough, family, descriptor) AS mentions
    FROM (${functions/known_borough_requests})
    WHERE complaint_type <> ''
), families AS (
    SELECT borough, family, count(*) AS complaint_count, count(DISTINCT complaint_type) AS type_count,
           first(descriptor ORDER BY mentions DESC, descriptor) FILTER (descriptor <> '') AS top_descriptor,
           sum(count(*)) OVER (PARTITION BY borough) AS area, sum(count(*)) OVER (PARTITION BY family) AS kind,
           sum(count(*)) OVER () AS city
    FROM used
    GROUP BY borough, family
)
SELECT borough, family, complaint_count, type_count,
       ((20000 * complaint_count + area) // (2 * area) / 100)::DECIMAL(12, 2) AS borough_pct,
       ((200 * complaint_count * city + area * kind) // (2 * area * kind) / 100)::DECIMAL(12, 2) AS ratio,
       top_descriptor
FROM families
