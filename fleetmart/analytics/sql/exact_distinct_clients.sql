-- The true figures that the caller sketches estimate.
WITH visits AS (
    SELECT (timestamp_utc + INTERVAL 8 HOUR)::DATE AS seen, remote_addr,
        count(*) AS requests, bool_or(status >= 500) AS failed
    FROM nginx_access
    WHERE remote_addr IS NOT NULL AND timestamp_utc IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT seen AS log_date, sum(requests)::BIGINT AS req_cnt FROM visits GROUP BY ALL
)
SELECT log_date, req_cnt,
    count(DISTINCT remote_addr) FILTER (seen = log_date) AS clients_1d,
    count(DISTINCT remote_addr) FILTER (seen > log_date - 7) AS clients_7d,
    count(DISTINCT remote_addr) AS clients_30d,
    count(DISTINCT remote_addr) FILTER (failed) AS failed_clients_30d
FROM days JOIN visits ON seen BETWEEN log_date - 29 AND log_date
GROUP BY log_date, req_cnt
