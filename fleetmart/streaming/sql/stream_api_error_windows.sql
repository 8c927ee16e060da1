-- uses: api_requests
WITH placed AS (
    SELECT url, status,
        time_bucket(INTERVAL 5 MINUTE, timestamp_utc) - to_minutes(unnest([0, 5]))
            AS window_start_utc
    FROM api_requests
)
SELECT window_start_utc, url,
    count(*) AS req_cnt,
    count(*) FILTER (status >= 500) AS err5xx_cnt,
    floor(10000 * (req_cnt - err5xx_cnt) / req_cnt + 0.5) / 100 AS availability_pct
FROM placed
GROUP BY window_start_utc, url
