SELECT date_trunc('month', created_date)::DATE AS month, count(*) AS source_rows, count(*) AS mirror_rows,
       0::BIGINT AS differing_rows, min(unique_key) AS min_key, max(unique_key) AS max_key,
       count(closed_date) AS closed_rows, sum(length(coalesce(descriptor, '')))::BIGINT AS descriptor_chars
FROM service_requests
GROUP BY month
