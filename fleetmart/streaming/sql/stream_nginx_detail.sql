-- uses: dwd_nginx_log_dtl
SELECT * FROM dwd_nginx_log_dtl
