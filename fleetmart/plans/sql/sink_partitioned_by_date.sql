-- uses: dwd_host_metric_dtl
WITH marked AS (
    SELECT *, ts_beijing::DATE AS stat_date,
        ifnull(
            date_trunc('month', ts_beijing) = DATE '2026-02-01' AND metric_value BETWEEN 0 AND 100,
            false
        ) AS rewritten
    FROM dwd_host_metric_dtl
), remaining AS (
    SELECT * FROM marked QUALIFY rewritten OR NOT bool_or(rewritten) OVER (PARTITION BY stat_date)
)
SELECT stat_date, count(*) AS row_cnt, sum(metric_value)::DECIMAL(20, 2) AS value_sum,
    min(ts_beijing) AS first_ts, max(ts_beijing) AS last_ts
FROM remaining
GROUP BY ALL
