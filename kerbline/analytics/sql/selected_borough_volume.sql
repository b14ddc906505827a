WITH volume AS (${analytics/monthly_volume})
SELECT 'default' AS selection, * FROM volume WHERE borough <> 'Unspecified'
UNION ALL
SELECT 'chosen', * FROM volume WHERE borough IN ('KELDWICK', 'TULLEN ISLE', 'Unspecified')
