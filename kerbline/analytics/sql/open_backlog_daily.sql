WITH used AS (
    SELECT agency, created_date::DATE AS filed_on, closed_date::DATE AS closed_on, count(*) AS requests
    FROM service_requests
    WHERE coalesce(closed_date, created_date) >= created_date
    GROUP BY ALL
), days AS (
    SELECT unnest(generate_series(min(filed_on), max(filed_on), INTERVAL 1 DAY))::DATE AS day FROM used
), grid AS (
    SELECT agency, unnest((SELECT list(day) FROM days)) AS day FROM (SELECT DISTINCT agency FROM used)
)
SELECT grid.agency, day, coalesce(sum(requests) FILTER (filed_on = day), 0)::BIGINT AS opened,
       coalesce(sum(requests) FILTER (closed_on = day), 0)::BIGINT AS closed,
       coalesce(sum(requests) FILTER (closed_on IS DISTINCT FROM day), 0)::BIGINT AS backlog
FROM grid
LEFT JOIN used ON used.agency IS NOT DISTINCT FROM grid.agency
              AND filed_on <= day AND coalesce(closed_on, DATE '9999-12-31') >= day
GROUP BY ALL
