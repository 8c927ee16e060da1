-- uses: ads_top_cpu_host_monthly
SELECT row_number() OVER (ORDER BY avg_cpu_pct DESC, host_id NULLS LAST)::INTEGER AS row_no,
    * EXCLUDE (stat_month)
FROM ads_top_cpu_host_monthly
WHERE stat_month = DATE '2026-01-01'
