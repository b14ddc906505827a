WITH RECURSIVE reports AS (${analytics/placed_reports}), links AS MATERIALIZED (
    SELECT unnest([unique_key, original_key]) AS one, unnest([original_key, unique_key]) AS other
    FROM (${analytics/nearby_report_pairs})
), reached (unique_key, member) AS (
    SELECT unique_key, unique_key FROM reports
    UNION
    SELECT unique_key, other FROM reached JOIN links ON one = member
)
SELECT reached.unique_key, min(member) AS incident_key, count(*) AS reports, min(created_date) AS started
FROM reached
JOIN reports ON reports.unique_key = member
GROUP BY reached.unique_key
