-- Each report with every earlier report of its type within 2 hours and 100 metres.
WITH reports AS (SELECT *, created_date::DATE AS day FROM (${analytics/placed_reports}))
SELECT later.unique_key, earlier.unique_key AS original_key,
       (epoch_us(later.created_date) - epoch_us(earlier.created_date)) / 1e6 AS gap_seconds,
       2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(earlier.latitude - later.latitude) / 2), 2)
           + cos(radians(later.latitude)) * cos(radians(earlier.latitude))
           * pow(sin(radians(earlier.longitude - later.longitude) / 2), 2)))) AS distance_m
FROM (SELECT * REPLACE (unnest([day - 1, day]) AS day) FROM reports) AS later
JOIN reports AS earlier USING (complaint_type, day)
WHERE gap_seconds BETWEEN 0 AND 7200 AND (gap_seconds > 0 OR original_key < later.unique_key) AND distance_m <= 100
