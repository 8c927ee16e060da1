-- uses: dwd_nginx_log_dtl
WITH fleet AS (
    SELECT ip, min(biz_line) AS biz_line FROM host_meta GROUP BY ALL
), totals AS (
    SELECT date_trunc('month', timezone('UTC', ts_utc) + INTERVAL 8 HOUR)::DATE AS stat_month,
        if(ip IS NULL, 'outside', 'fleet') AS caller_kind, biz_line,
        count(*) AS req_cnt, count(*) FILTER (status >= 500) AS err5xx_cnt,
        sum(bytes_clean)::BIGINT AS total_bytes
    FROM dwd_nginx_log_dtl LEFT JOIN fleet ON remote_addr = ip
    GROUP BY ALL
)
SELECT *, 100 * req_cnt / sum(req_cnt) OVER (PARTITION BY stat_month) AS share_pct FROM totals
