-- The JSON objects of the good pages.
SELECT page_id, run_id, generate_subscripts(objects, 1)::INT AS record_no, unnest(objects) AS item
FROM (SELECT *, json_extract(CASE WHEN is_good THEN body END, '$[*]') AS objects FROM (${sources/checked_pages}))
