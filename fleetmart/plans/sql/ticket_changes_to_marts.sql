-- uses: monthly_alerts_before_changes as earlier, monthly_alerts_after_changes as later
SELECT later.*, coalesce(earlier.total_alerts, 0) AS alerts_before
FROM later
LEFT JOIN earlier ON earlier.stat_month IS NOT DISTINCT FROM later.stat_month
    AND earlier.datacenter IS NOT DISTINCT FROM later.datacenter
