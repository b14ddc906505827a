WITH RECURSIVE dense AS MATERIALIZED (
    SELECT floor(latitude * 256)::INT AS cell_y, floor(longitude * 256)::INT AS cell_x, count(*) AS complaint_count
    FROM (${functions/located_requests})
    GROUP BY cell_y, cell_x
    QUALIFY count(*) * count(*) OVER () >= 2 * sum(count(*)) OVER ()
), touching AS MATERIALIZED (
    SELECT one.cell_y AS from_y, one.cell_x AS from_x, other.*
    FROM dense AS one
    JOIN dense AS other ON abs(one.cell_y - other.cell_y) <= 1 AND abs(one.cell_x - other.cell_x) <= 1
), reached AS (
    SELECT *, cell_y AS y, cell_x AS x, complaint_count AS requests FROM dense
    UNION
    SELECT reached.cell_y, reached.cell_x, reached.complaint_count, next.cell_y, next.cell_x, next.complaint_count
    FROM reached
    JOIN touching AS next ON from_y = y AND from_x = x
)
SELECT cell_y, cell_x, complaint_count, min(y) AS region_y, first(x ORDER BY y, x) AS region_x,
       count(*) AS region_cells, sum(requests)::BIGINT AS region_requests
FROM reached
GROUP BY ALL
