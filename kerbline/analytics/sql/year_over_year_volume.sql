WITH counts AS (
    SELECT date_trunc('month', created_date)::DATE AS month, borough, complaint_type, count(*) AS filed
    FROM (${functions/known_borough_requests})
    WHERE created_date IS NOT NULL AND complaint_type <> ''
    GROUP BY ALL
), earlier AS (
    SELECT (month + INTERVAL 1 YEAR)::DATE AS month, borough, complaint_type, filed AS before FROM counts
)
SELECT month, borough, complaint_type, coalesce(filed, 0) AS complaint_count, coalesce(before, 0) AS prior_count,
       (sign(complaint_count - before) * ((20000 * abs(complaint_count - before) + before) // (2 * before))
           / 100)::DECIMAL(12, 2) AS change_pct
FROM counts
FULL JOIN earlier USING (month, borough, complaint_type)
WHERE month BETWEEN (SELECT min(month) FROM earlier) AND (SELECT max(month) FROM counts)
