-- Every row of the four marts, with its main figure and the number of detail rows behind it.
-- uses: dwd_host_metric_dtl, ads_host_availability, ads_top_cpu_host_monthly
-- uses: ads_alert_monthly_summary, ads_api_availability
WITH cpu AS (
    SELECT ts_beijing::DATE AS day, host_id AS host FROM dwd_host_metric_dtl
    WHERE metric_name = 'cpu_pct'
)
SELECT 'ads_host_availability' AS table_name, stat_date AS period, host_id AS subject,
    availability_pct AS figure, count(*) AS detail_cnt
FROM ads_host_availability
JOIN cpu ON day IS NOT DISTINCT FROM stat_date AND host IS NOT DISTINCT FROM host_id
GROUP BY ALL
UNION ALL
SELECT 'ads_top_cpu_host_monthly', stat_month, host_id, avg_cpu_pct, count(*)
FROM ads_top_cpu_host_monthly
JOIN cpu ON date_trunc('month', day)::DATE IS NOT DISTINCT FROM stat_month
    AND host IS NOT DISTINCT FROM host_id
GROUP BY ALL
UNION ALL
SELECT 'ads_alert_monthly_summary', stat_month, datacenter, avg_recovery_min, total_alerts
FROM ads_alert_monthly_summary
UNION ALL
SELECT 'ads_api_availability', log_date, url, availability_pct, req_cnt FROM ads_api_availability
