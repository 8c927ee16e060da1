-- uses: dws_alert_daily
SELECT * FROM dws_alert_daily
