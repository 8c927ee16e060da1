-- The ordinary daily summary, over the samples that are in range.
-- uses: drop_outliers as zabbix_export, dws_host_metric_daily
SELECT * FROM dws_host_metric_daily
