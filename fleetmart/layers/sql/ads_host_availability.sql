-- uses: dwd_host_metric_dtl
SELECT ts_beijing::DATE AS stat_date, host_id,
    if(sum(metric_value) < 80 * count(*), 100, 0)::DOUBLE AS availability_pct
FROM dwd_host_metric_dtl
WHERE metric_name = 'cpu_pct'
GROUP BY ALL
