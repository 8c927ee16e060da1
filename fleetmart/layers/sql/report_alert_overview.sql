-- uses: ads_alert_monthly_summary
SELECT row_number() OVER (
    ORDER BY stat_month DESC NULLS LAST, total_alerts DESC, datacenter NULLS LAST
)::INTEGER AS row_no, *
FROM ads_alert_monthly_summary
QUALIFY row_no <= 10
