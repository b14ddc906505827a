SELECT file_id, record_no,
       coalesce(fields[list_position(header, 'unique_key')], '') AS unique_key,
       coalesce(fields[list_position(header, 'created_date')], '') AS created_date,
       coalesce(fields[list_position(header, 'closed_date')], '') AS closed_date,
       coalesce(fields[list_position(header, 'agency')], '') AS agency,
       coalesce(fields[list_position(header, 'complaint_type')], '') AS complaint_type,
       coalesce(fields[list_position(header, 'descriptor')], '') AS descriptor,
       coalesce(fields[list_position(header, 'location_type')], '') AS location_type,
       coalesce(fields[list_position(header, 'borough')], '') AS borough,
       coalesce(fields[list_position(header, 'incident_zip')], '') AS incident_zip,
       coalesce(fields[list_position(header, 'status')], '') AS status,
       coalesce(fields[list_position(header, 'latitude')], '') AS latitude,
       coalesce(fields[list_position(header, 'longitude')], '') AS longitude
FROM (${sources/split_csv_records})
WHERE record_no > 0 AND len(fields) <= len(header)
  AND file_id IN (SELECT file_id FROM (${sources/csv_header_check}) WHERE missing_columns = '')
