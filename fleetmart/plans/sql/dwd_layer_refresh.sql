-- uses: dwd_host_metric_dtl, dwd_alert_dtl, dwd_nginx_log_dtl
SELECT 'dwd_host_metric_dtl' AS table_name, count(*) AS row_cnt FROM dwd_host_metric_dtl
UNION ALL SELECT 'dwd_alert_dtl', count(*) FROM dwd_alert_dtl
UNION ALL SELECT 'dwd_nginx_log_dtl', count(*) FROM dwd_nginx_log_dtl
