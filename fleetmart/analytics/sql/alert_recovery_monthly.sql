-- uses: host_owners
SELECT date_trunc('month', created_at_utc + INTERVAL 8 HOUR)::DATE AS stat_month,
    datacenter, severity,
    count(*) AS resolved_cnt,
    avg(duration_min) AS avg_min,
    quantile_cont(duration_min, 0.5) AS p50_min,
    quantile_cont(duration_min, 0.95) AS p95_min,
    max(duration_min) AS max_min
FROM (SELECT DISTINCT * FROM alert_tickets) LEFT JOIN host_owners USING (host_id)
WHERE ticket_id IS NOT NULL AND created_at_utc IS NOT NULL
    AND status = '已解决' AND duration_min >= 0
GROUP BY ALL
