SELECT *
FROM (${analytics/borough_type_counts})
WHERE complaint_type <> ''
QUALIFY row_number() OVER (PARTITION BY borough ORDER BY complaint_count DESC, complaint_type) <= 10
