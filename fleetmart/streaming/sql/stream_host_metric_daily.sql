-- uses: dws_host_metric_daily
SELECT * FROM dws_host_metric_daily
