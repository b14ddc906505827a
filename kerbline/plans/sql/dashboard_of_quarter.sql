WITH service_requests AS (${plans/first_records_of_quarter})
${plans/dashboard_measures}
