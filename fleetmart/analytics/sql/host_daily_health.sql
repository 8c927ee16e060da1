-- uses: finite_samples, placed_tickets, host_owners
WITH metrics AS (
    SELECT local_time::DATE AS stat_date, host_id,
        avg(value) FILTER (metric_name = 'cpu_pct') AS cpu_avg,
        avg(value) FILTER (metric_name = 'mem_pct') AS mem_avg,
        max(value) FILTER (metric_name = 'disk_pct') AS disk_max,
        avg(value) FILTER (metric_name = 'net_in_kbps') AS net_avg
    FROM finite_samples
    WHERE metric_name IN ('cpu_pct', 'mem_pct', 'disk_pct', 'net_in_kbps')
    GROUP BY ALL
), alerts AS (
    SELECT local_time::DATE AS stat_date, host_id, count(*) AS n,
        min(severity) FILTER (severity IN ('P0', 'P1', 'P2', 'P3')) AS worst_severity
    FROM placed_tickets
    GROUP BY ALL
)
SELECT stat_date, host_id, datacenter, biz_line, cpu_avg, mem_avg, disk_max, net_avg,
    ifnull(n, 0) AS alert_cnt, worst_severity
FROM metrics FULL JOIN alerts USING (stat_date, host_id) LEFT JOIN host_owners USING (host_id)
