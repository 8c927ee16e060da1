-- The hours that the traffic forecast covers, and the API requests that came in them.
-- uses: api_requests
SELECT ts_hour, count(local_time) AS actual_cnt
FROM range(TIMESTAMP '2026-03-25', TIMESTAMP '2026-04-01', INTERVAL 1 HOUR) hours(ts_hour)
LEFT JOIN api_requests ON date_trunc('hour', local_time) = ts_hour
GROUP BY ALL
