-- uses: cpu_samples, placed_tickets, host_owners
WITH months AS (
    SELECT date_trunc('month', local_time)::DATE AS stat_month, host_id,
        count(*) AS sample_cnt, quantile_cont(value, 0.95) AS p95_cpu_pct
    FROM cpu_samples
    GROUP BY ALL
), alerted AS (
    SELECT date_trunc('month', local_time)::DATE AS stat_month, host_id FROM placed_tickets
)
SELECT stat_month, host_id, datacenter, biz_line, sample_cnt, p95_cpu_pct
FROM months ANTI JOIN alerted USING (stat_month, host_id) LEFT JOIN host_owners USING (host_id)
WHERE sample_cnt >= 24 AND round(p95_cpu_pct, 9) < 10
