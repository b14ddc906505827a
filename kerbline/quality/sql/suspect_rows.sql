-- The suspicious rows of a relation named raw.
WITH names AS (SELECT borough FROM boroughs UNION SELECT 'Unspecified')
SELECT *
FROM raw
WHERE incident_zip IN (FROM names) OR status IN (FROM names) OR incident_zip IN ('In Progress', 'Closed')
