-- Requests that count toward response times, with their duration in microseconds.
SELECT *, epoch_us(closed_date) - epoch_us(created_date) AS micros
FROM service_requests
WHERE micros >= 0 AND micros < 30 * 86400000000
