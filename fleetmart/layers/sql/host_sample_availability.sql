-- uses: dwd_host_metric_dtl
SELECT ts_beijing::DATE AS stat_date, host_id,
    count(*) AS sample_cnt,
    count(*) FILTER (metric_value < 80) AS ok_cnt,
    floor(10000 * ok_cnt / sample_cnt + 0.5) / 100 AS availability_pct
FROM dwd_host_metric_dtl
WHERE metric_name = 'cpu_pct'
GROUP BY stat_date, host_id
