-- uses: cpu_samples, host_owners
WITH days AS (
    SELECT local_time::DATE AS stat_date, host_id, avg(value) AS mean FROM cpu_samples GROUP BY ALL
), months AS (
    SELECT date_trunc('month', stat_date)::DATE AS stat_month, host_id, datacenter,
        avg(mean) AS avg_cpu_pct
    FROM days LEFT JOIN host_owners USING (host_id)
    GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (
        PARTITION BY stat_month, datacenter ORDER BY round(avg_cpu_pct, 9) DESC
    ) AS cpu_rank
    FROM months
)
SELECT r.*, earlier.avg_cpu_pct AS prev_avg_cpu_pct, earlier.cpu_rank - r.cpu_rank AS rank_gain
FROM ranked r LEFT JOIN ranked earlier
    ON earlier.host_id = r.host_id AND earlier.stat_month + INTERVAL 1 MONTH = r.stat_month
