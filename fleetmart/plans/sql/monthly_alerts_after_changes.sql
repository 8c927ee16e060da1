-- uses: ticket_upsert as alert_tickets, ads_alert_monthly_summary
SELECT * FROM ads_alert_monthly_summary
