SELECT agency, (floor((median(micros) + 432e6) / 864e6) / 100)::DECIMAL(12, 2) AS median_response_days
FROM (${functions/valid_closures})
GROUP BY agency
