-- Requests with usable coordinates.
SELECT *
FROM service_requests
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
