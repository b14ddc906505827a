SELECT panel, borough::VARCHAR AS borough, item::VARCHAR AS item, metric,
       amount::DECIMAL(20, 2) AS amount, day::DATE AS day
FROM (
    SELECT 'summary_kpis' AS panel, unnest(['total_requests', 'borough_count', 'min_date', 'max_date']) AS metric,
           unnest([total_requests, borough_count]) AS amount, unnest([NULL, NULL, min_date, max_date]) AS day
    FROM (${analytics/summary_kpis})
    UNION ALL BY NAME
    SELECT 'monthly_volume' AS panel, borough, month::VARCHAR AS item,
           'complaint_count' AS metric, complaint_count AS amount
    FROM (${analytics/monthly_volume})
    UNION ALL BY NAME
    SELECT 'top_complaint_types' AS panel, borough, complaint_type AS item,
           'complaint_count' AS metric, complaint_count AS amount
    FROM (${analytics/top_complaint_types})
    UNION ALL BY NAME
    SELECT 'heat_share' AS panel, borough,
           unnest(['heat_cnt', 'total', 'pct_heat']) AS metric, unnest([heat_cnt, total, pct_heat]) AS amount
    FROM (${analytics/heat_share})
    UNION ALL BY NAME
    SELECT 'median_response_days' AS panel, agency AS item,
           'median_response_days' AS metric, median_response_days AS amount
    FROM (${analytics/median_response_days})
    UNION ALL BY NAME
    SELECT 'overrepresented_types' AS panel, borough, complaint_type AS item,
           unnest(['borough_pct', 'city_pct', 'overrepresentation_ratio']) AS metric,
           unnest([borough_pct, city_pct, overrepresentation_ratio]) AS amount
    FROM (${analytics/overrepresented_types})
)
