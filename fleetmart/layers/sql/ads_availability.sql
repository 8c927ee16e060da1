-- uses: ads_host_availability, ads_api_availability
SELECT stat_date, 'host' AS entity_type, host_id AS entity_id, availability_pct
FROM ads_host_availability
UNION ALL
SELECT log_date, 'api', url, availability_pct FROM ads_api_availability
