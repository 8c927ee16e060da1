WITH rates AS (
    SELECT *, count(*) OVER (
        PARTITION BY remote_addr ORDER BY epoch_us(timestamp_utc)
        RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
    ) AS rate
    FROM nginx_access
    WHERE remote_addr IS NOT NULL AND timestamp_utc IS NOT NULL
)
SELECT (timestamp_utc + INTERVAL 8 HOUR)::DATE AS log_date, remote_addr,
    count(*) AS req_cnt, count(*) FILTER (status = 404) AS err404_cnt,
    max(rate) AS peak_rate, first(timestamp_utc ORDER BY rate DESC, timestamp_utc) AS peak_at_utc
FROM rates
GROUP BY ALL
