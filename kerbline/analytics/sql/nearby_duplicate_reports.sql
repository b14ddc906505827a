SELECT unique_key, original_key, count(*) OVER (PARTITION BY unique_key) AS candidates, gap_seconds, distance_m
FROM (${analytics/nearby_report_pairs})
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY gap_seconds DESC, original_key) = 1
