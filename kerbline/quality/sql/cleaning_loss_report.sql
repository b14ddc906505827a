WITH cells AS (
    SELECT unnest(['unique_key', 'created_date', 'closed_date', 'latitude', 'longitude']) AS column_name,
           unnest([s.unique_key, s.created_date, s.closed_date, s.latitude, s.longitude]) AS value,
           unnest([c.unique_key IS NULL, c.created_date IS NULL, c.closed_date IS NULL,
                   c.latitude IS NULL, c.longitude IS NULL]) AS is_null
    FROM staged_rows AS s
    JOIN (${operators/clean_staged_rows}) AS c USING (row_no)
), classified AS (
    SELECT *, is_null AND replace(coalesce(value, ''), ' ', '') <> '' AS is_lost,
           count(*) OVER (PARTITION BY column_name, value) AS copies
    FROM cells
)
SELECT column_name, count(*) FILTER (is_null AND NOT is_lost) AS blank, count(*) FILTER (NOT is_null) AS parsed,
       count(*) FILTER (is_lost) AS lost, first(value ORDER BY copies DESC, value) FILTER (is_lost) AS top_lost_value,
       coalesce(max(copies) FILTER (is_lost), 0) AS top_lost_count
FROM classified
GROUP BY column_name
