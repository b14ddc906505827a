WITH daily AS (
    SELECT complaint_type, created_date::DATE AS day, count(*) AS complaint_count,
           count(DISTINCT incident_zip) FILTER (regexp_full_match(incident_zip, '[0-9]{5}')) AS zips
    FROM service_requests
    WHERE created_date IS NOT NULL AND complaint_type <> ''
    GROUP BY ALL
), compared AS (
    SELECT *, (SELECT coalesce(sum(other.complaint_count), 0)
               FROM daily AS other
               WHERE other.complaint_type = daily.complaint_type
                 AND other.day BETWEEN daily.day - 28 AND daily.day - 1) AS before
    FROM daily
)
SELECT complaint_type, day, complaint_count, before / 28 AS baseline, zips
FROM compared
WHERE day >= (SELECT min(day) + 28 FROM daily) AND complaint_count >= 5 AND 28 * complaint_count > 3 * before
