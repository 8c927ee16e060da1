-- uses: finite_samples, host_owners
SELECT date_trunc('month', local_time)::DATE AS stat_month, metric_name,
    CASE grouping(datacenter, biz_line)
        WHEN 0 THEN 'biz_line' WHEN 1 THEN 'datacenter' ELSE 'fleet'
    END AS grain,
    datacenter, biz_line,
    count(DISTINCT host_id) AS host_cnt,
    count(*) AS sample_cnt,
    avg(value) AS avg_value,
    quantile_cont(value, 0.95) AS p95_value
FROM finite_samples LEFT JOIN host_owners USING (host_id)
WHERE metric_name IN ('cpu_pct', 'mem_pct', 'disk_pct') AND value BETWEEN 0 AND 100
GROUP BY stat_month, metric_name, ROLLUP (datacenter, biz_line)
