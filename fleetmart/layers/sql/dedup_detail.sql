-- uses: dwd_host_metric_dtl
SELECT host_id, metric_name, ts_beijing, max(metric_value) AS metric_value, count(*) AS copy_cnt
FROM dwd_host_metric_dtl
GROUP BY ALL
