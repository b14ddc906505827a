SELECT agency, (floor((median(micros) + 18e6) / 36e6) / 100)::DECIMAL(12, 2) AS median_response_hours
FROM (${functions/valid_closures})
GROUP BY agency
