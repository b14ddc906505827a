-- Every page, with whether it is good.
SELECT *, coalesce(CASE WHEN http_status = 200 AND json_valid(body)
                        THEN json_type(body) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$[*]')) END,
                   false) AS is_good
FROM api_pages
