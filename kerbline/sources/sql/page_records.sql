SELECT page_id, record_no,
       item ->> 'unique_key' AS unique_key, item ->> 'created_date' AS created_date,
       item ->> 'closed_date' AS closed_date, item ->> 'agency' AS agency,
       item ->> 'complaint_type' AS complaint_type, item ->> 'descriptor' AS descriptor,
       item ->> 'location_type' AS location_type, item ->> 'borough' AS borough,
       item ->> 'incident_zip' AS incident_zip, item ->> 'status' AS status,
       item ->> 'latitude' AS latitude, item ->> 'longitude' AS longitude
FROM (${sources/page_objects})
