-- uses: starting_tickets as alert_tickets, ads_alert_monthly_summary
SELECT * FROM ads_alert_monthly_summary
