WITH service_requests AS (${plans/first_sightings})
${analytics/monthly_volume}
