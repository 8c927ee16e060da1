-- uses: dws_host_metric_daily, dws_alert_daily, dws_nginx_daily
SELECT 'dws_host_metric_daily' AS table_name, count(*) AS row_cnt FROM dws_host_metric_daily
UNION ALL SELECT 'dws_alert_daily', count(*) FROM dws_alert_daily
UNION ALL SELECT 'dws_nginx_daily', count(*) FROM dws_nginx_daily
