-- The true count of every URL and month, among which the heavy ones are estimated.
SELECT date_trunc('month', timestamp_utc + INTERVAL 8 HOUR)::DATE AS stat_month, url,
    count(*) AS req_cnt,
    (sum(count(*)) OVER (PARTITION BY stat_month))::BIGINT AS month_req_cnt
FROM nginx_access
WHERE url IS NOT NULL AND timestamp_utc IS NOT NULL
GROUP BY stat_month, url
