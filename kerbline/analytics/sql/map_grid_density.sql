WITH typed AS (
    SELECT cells_per_degree, floor(latitude * cells_per_degree)::INT AS cell_y,
           floor(longitude * cells_per_degree)::INT AS cell_x, complaint_type, count(*) AS requests
    FROM (SELECT *, unnest([16, 128, 1024]) AS cells_per_degree FROM (${functions/located_requests}))
    GROUP BY ALL
)
SELECT cells_per_degree, cell_y, cell_x, sum(requests)::BIGINT AS complaint_count,
       coalesce(sum(requests) FILTER (complaint_type = 'HEAT/HOT WATER'), 0)::BIGINT AS heat_count,
       first(complaint_type ORDER BY requests DESC, complaint_type) FILTER (complaint_type <> '') AS top_type
FROM typed
GROUP BY ALL
