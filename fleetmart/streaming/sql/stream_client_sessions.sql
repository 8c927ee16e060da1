WITH starts AS (
    SELECT *, ifnull(timestamp_utc > lag(timestamp_utc) OVER (
        PARTITION BY remote_addr ORDER BY timestamp_utc
    ) + INTERVAL 30 MINUTE, true) AS opens
    FROM nginx_access
    WHERE remote_addr IS NOT NULL AND timestamp_utc IS NOT NULL
), visits AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY remote_addr ORDER BY timestamp_utc) AS visit
    FROM starts
)
SELECT remote_addr, min(timestamp_utc) AS start_utc, max(timestamp_utc) AS end_utc,
    count(*) AS req_cnt, count(*) FILTER (status >= 500) AS err5xx_cnt
FROM visits
GROUP BY remote_addr, visit
