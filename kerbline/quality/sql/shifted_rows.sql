WITH raw AS (SELECT * FROM staged_rows)
SELECT *, count(*) OVER () AS suspect_total
FROM (${quality/suspect_rows})
ORDER BY row_no
LIMIT 20
