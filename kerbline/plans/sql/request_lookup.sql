SELECT *
FROM service_requests
WHERE created_date >= TIMESTAMP '2023-01-01' AND created_date < TIMESTAMP '2023-04-01'
  AND borough = 'BRAMMOCK' AND complaint_type = 'HEAT/HOT WATER' AND agency = 'HSGB'
