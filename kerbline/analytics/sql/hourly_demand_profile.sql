WITH hours AS (
    SELECT borough, complaint_type, created_date::DATE AS day, hour(created_date)::INT AS hour, count(*) AS requests
    FROM (${functions/known_borough_requests})
    WHERE created_date IS NOT NULL AND complaint_type <> ''
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM hours
), weekdays AS (
    SELECT isodow(day) AS weekday, count(*) AS occurrences FROM calendar GROUP BY ALL
), slots AS (
    SELECT borough, complaint_type, (slot // 24 + 1)::INT AS weekday, (slot % 24)::INT AS hour
    FROM (SELECT *, unnest(range(168)) AS slot FROM (SELECT DISTINCT borough, complaint_type FROM hours))
)
SELECT borough, complaint_type, slots.weekday, slots.hour,
       coalesce(sum(requests), 0)::BIGINT AS complaint_count,
       complaint_count / occurrences AS mean_count,
       CASE WHEN occurrences > 0 THEN coalesce(max(requests), 0) END AS max_count
FROM slots
LEFT JOIN (SELECT *, isodow(day) AS weekday FROM hours) USING (borough, complaint_type, weekday, hour)
LEFT JOIN weekdays USING (weekday)
GROUP BY borough, complaint_type, slots.weekday, slots.hour, occurrences
