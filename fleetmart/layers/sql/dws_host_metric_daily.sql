-- uses: dwd_host_metric_dtl
SELECT ts_beijing::DATE AS stat_date, host_id, metric_name,
    sum(metric_value)::DOUBLE / count(*) AS avg_value,
    max(metric_value) AS max_value,
    min(metric_value) AS min_value,
    quantile_cont(metric_value::DOUBLE, 0.95) AS p95_value,
    count(*) AS sample_cnt
FROM dwd_host_metric_dtl
GROUP BY ALL
