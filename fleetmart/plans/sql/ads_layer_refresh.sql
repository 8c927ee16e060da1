-- uses: ads_host_availability, ads_top_cpu_host_monthly
-- uses: ads_alert_monthly_summary, ads_api_availability
SELECT 'ads_host_availability' AS table_name, count(*) AS row_cnt FROM ads_host_availability
UNION ALL SELECT 'ads_top_cpu_host_monthly', count(*) FROM ads_top_cpu_host_monthly
UNION ALL SELECT 'ads_alert_monthly_summary', count(*) FROM ads_alert_monthly_summary
UNION ALL SELECT 'ads_api_availability', count(*) FROM ads_api_availability
