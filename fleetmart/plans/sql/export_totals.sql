-- What an export must hold, however it is divided into files.
-- uses: dwd_host_metric_dtl
SELECT metric_name, count(*) AS row_cnt, sum(metric_value)::DECIMAL(20, 2) AS value_sum,
    min(ts_beijing) AS first_ts, max(ts_beijing) AS last_ts
FROM dwd_host_metric_dtl
GROUP BY ALL
