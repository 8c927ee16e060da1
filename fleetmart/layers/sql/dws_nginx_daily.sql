-- uses: dwd_nginx_log_dtl
SELECT log_date, url,
    count(*) AS req_cnt,
    sum(bytes_clean)::BIGINT AS total_bytes,
    count(*) FILTER (status >= 500) AS err5xx_cnt,
    count(*) FILTER (status = 404) AS err404_cnt
FROM dwd_nginx_log_dtl
GROUP BY ALL
