-- uses: dwd_layer_refresh, dws_layer_refresh, ads_layer_refresh
SELECT 'ods' AS layer, 'ods_host_meta' AS table_name, count(*) AS row_cnt FROM host_meta
UNION ALL SELECT 'ods', 'ods_zabbix_metric', count(*) FROM zabbix_export
UNION ALL SELECT 'ods', 'ods_nginx_log', count(*) FROM nginx_access
UNION ALL SELECT 'ods', 'ods_alert_ticket', count(*) FROM alert_tickets
UNION ALL SELECT 'dwd', * FROM dwd_layer_refresh
UNION ALL SELECT 'dws', * FROM dws_layer_refresh
UNION ALL SELECT 'ads', * FROM ads_layer_refresh
