SELECT *
FROM (${analytics/borough_type_ratios})
ORDER BY overrepresentation_ratio DESC, borough, complaint_type
LIMIT 25
