-- uses: dwd_alert_dtl
SELECT alert_date, datacenter, biz_line, severity,
    count(*) AS alert_cnt,
    sum(duration_min)::BIGINT AS total_duration_min,
    sum(duration_min) / count(duration_min) AS avg_duration_min,
    count(DISTINCT host_id) AS affected_host_cnt
FROM dwd_alert_dtl
GROUP BY ALL
