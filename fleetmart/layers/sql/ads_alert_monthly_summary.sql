-- uses: dws_alert_daily
SELECT date_trunc('month', alert_date)::DATE AS stat_month, datacenter,
    sum(alert_cnt)::BIGINT AS total_alerts,
    ifnull(sum(alert_cnt) FILTER (severity = 'P0'), 0)::BIGINT AS p0_alerts,
    ifnull(sum(alert_cnt) FILTER (severity = 'P1'), 0)::BIGINT AS p1_alerts,
    round(avg(avg_duration_min)::DECIMAL(30, 9), 1)::DOUBLE AS avg_recovery_min
FROM dws_alert_daily
GROUP BY ALL
