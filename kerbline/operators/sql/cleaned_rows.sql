-- The rows of a relation named raw, parsed, and with null for empty text.
SELECT * REPLACE (
    nullif(agency, '') AS agency, nullif(complaint_type, '') AS complaint_type,
    nullif(descriptor, '') AS descriptor, nullif(location_type, '') AS location_type,
    nullif(borough, '') AS borough, nullif(incident_zip, '') AS incident_zip, nullif(status, '') AS status)
FROM (${operators/typed_rows})
