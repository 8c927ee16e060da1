-- Requests to the API that have a time, with their local time.
SELECT *, timestamp_utc + INTERVAL 8 HOUR AS local_time
FROM nginx_access
WHERE timestamp_utc IS NOT NULL AND starts_with(url, '/api/')
