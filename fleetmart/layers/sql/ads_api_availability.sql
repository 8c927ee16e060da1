-- uses: dws_nginx_daily
SELECT * EXCLUDE (total_bytes, err404_cnt),
    floor(10000 * (req_cnt - err5xx_cnt) / req_cnt + 0.5) / 100 AS availability_pct
FROM dws_nginx_daily
WHERE starts_with(url, '/api/')
