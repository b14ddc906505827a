WITH offers AS (
    SELECT 'volume' AS selector, borough FROM (${analytics/monthly_volume})
    UNION
    SELECT 'top_types', borough FROM (${analytics/top_complaint_types})
)
SELECT *, (row_number() OVER (PARTITION BY selector ORDER BY borough))::INT AS position,
       CASE WHEN selector = 'volume' THEN borough <> 'Unspecified' ELSE position = 1 END AS is_default
FROM offers
