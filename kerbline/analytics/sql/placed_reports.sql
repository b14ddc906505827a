-- The requests that can be compared by place, time and type.
SELECT * FROM (${functions/located_requests}) WHERE created_date IS NOT NULL AND complaint_type <> ''
