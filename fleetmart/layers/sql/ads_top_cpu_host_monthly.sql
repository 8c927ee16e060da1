-- uses: dws_host_metric_daily
WITH scores AS (
    SELECT date_trunc('month', stat_date)::DATE AS stat_month, host_id,
        avg(avg_value)::DECIMAL(20, 9) AS score, max(max_value) AS peak_cpu_pct
    FROM dws_host_metric_daily
    WHERE metric_name = 'cpu_pct'
    GROUP BY ALL
), places AS (
    SELECT *, rank() OVER (PARTITION BY stat_month ORDER BY score DESC, host_id NULLS LAST) AS place
    FROM scores
)
SELECT stat_month, host_id, round(score, 2)::DOUBLE AS avg_cpu_pct, peak_cpu_pct
FROM places
WHERE place <= 10
