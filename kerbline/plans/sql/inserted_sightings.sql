SELECT * EXCLUDE (arrival_id, landed_at, observed_at), arrival_id
FROM (${plans/first_sightings})
ANTI JOIN service_requests USING (unique_key)
