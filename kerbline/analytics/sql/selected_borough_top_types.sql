SELECT *
FROM (${analytics/top_complaint_types})
QUALIFY borough = min(borough) OVER ()
