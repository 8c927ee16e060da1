-- uses: hourly_means
SELECT host_id, other.metric_name, count(*) AS hour_cnt,
    CASE
        WHEN count(DISTINCT round(cpu.avg_value, 9)) > 1
            AND count(DISTINCT round(other.avg_value, 9)) > 1
        THEN corr(cpu.avg_value, other.avg_value)
    END AS correlation
FROM hourly_means cpu JOIN hourly_means other USING (host_id, ts_hour)
WHERE cpu.metric_name = 'cpu_pct' AND other.metric_name <> 'cpu_pct'
GROUP BY ALL
HAVING hour_cnt >= 24
