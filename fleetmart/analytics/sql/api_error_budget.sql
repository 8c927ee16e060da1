-- uses: api_requests
WITH days AS (
    SELECT local_time::DATE AS log_date, url,
        count(*) AS req_cnt, count(*) FILTER (status >= 500) AS err5xx_cnt
    FROM api_requests
    GROUP BY ALL
), periods AS (
    SELECT d.*, sum(p.req_cnt)::BIGINT AS req_30d, sum(p.err5xx_cnt)::BIGINT AS err_30d
    FROM days d JOIN days p ON p.url = d.url AND p.log_date BETWEEN d.log_date - 29 AND d.log_date
    GROUP BY ALL
)
SELECT *, 100 * (req_30d - err_30d) / req_30d AS availability_30d_pct,
    1000 * err_30d / req_30d AS budget_used, 1000 * err_30d > req_30d AS breached
FROM periods
