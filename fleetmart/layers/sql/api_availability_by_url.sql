-- uses: api_requests
SELECT url,
    count(*) AS req_cnt,
    count(*) FILTER (status >= 500) AS err5xx_cnt,
    floor(10000 * (req_cnt - err5xx_cnt) / req_cnt + 0.5) / 100 AS availability_pct
FROM api_requests
GROUP BY url
