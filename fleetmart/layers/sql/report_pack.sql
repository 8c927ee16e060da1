-- uses: report_alert_overview, report_top_cpu_hosts, report_host_trend, report_api_availability
WITH headlines AS (
    SELECT 'report_alert_overview' AS report, row_no, stat_month AS period, datacenter AS subject,
        total_alerts::DOUBLE AS figure
    FROM report_alert_overview
    UNION ALL
    SELECT 'report_top_cpu_hosts', row_no, DATE '2026-01-01', host_id, avg_cpu_pct
    FROM report_top_cpu_hosts
    UNION ALL
    SELECT 'report_host_trend', row_no, stat_date, 'H00001', availability_pct
    FROM report_host_trend
    UNION ALL
    SELECT 'report_api_availability', row_no, NULL, url, availability_pct
    FROM report_api_availability
)
SELECT report, row_no, count(*) OVER (PARTITION BY report) AS total_rows, period, subject, figure
FROM headlines
QUALIFY row_no <= least(total_rows, 15)
