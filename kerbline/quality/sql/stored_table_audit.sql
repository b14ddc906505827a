WITH months AS (
    SELECT date_trunc('month', created_date)::DATE AS month, count(*) AS requests,
           count(*) FILTER (closed_date < created_date) AS closed_before_filed,
           count(*) FILTER (status = 'Closed' AND closed_date IS NULL) AS closed_without_date,
           count(closed_date) FILTER (status <> 'Closed') AS open_with_closed_date,
           requests - count(*) FILTER (status IN ('Open', 'In Progress', 'Dispatched', 'On Hold', 'Closed'))
               AS unknown_status,
           requests - count(nullif(agency, '')) AS no_agency,
           requests - count(nullif(complaint_type, '')) AS no_complaint_type,
           count(*) FILTER (coalesce(r.borough, '') IN ('', 'Unspecified')) AS no_borough,
           requests - no_borough - count(b.borough) AS unlisted_borough,
           requests - count(*) FILTER (regexp_full_match(incident_zip, '[0-9]{5}')) AS no_usable_zip,
           count(*) FILTER (regexp_full_match(incident_zip, '[0-9]{5}') AND z.zip IS NULL) AS unlisted_zip,
           count(*) FILTER (b.borough <> z.borough) AS zip_of_other_borough,
           requests - count(located.unique_key) AS no_usable_position
    FROM service_requests AS r
    LEFT JOIN boroughs AS b ON b.borough = r.borough
    LEFT JOIN zip_areas AS z ON z.zip = r.incident_zip
    LEFT JOIN (SELECT unique_key FROM (${functions/located_requests})) AS located ON located.unique_key = r.unique_key
    GROUP BY month
)
SELECT month, rule, failing, requests,
       ((20000 * failing + requests) // (2 * requests) / 100)::DECIMAL(12, 2) AS pct_failing
FROM (UNPIVOT months ON COLUMNS(* EXCLUDE (month, requests)) INTO NAME rule VALUE failing)
