-- All values of every group whose percentiles the metric sketches estimate.
-- uses: host_owners
SELECT date_trunc('month', clock_utc + INTERVAL 8 HOUR)::DATE AS stat_month, datacenter,
    itemid AS metric_name, list(value ORDER BY value) AS sorted_values
FROM zabbix_export LEFT JOIN host_owners ON hostid = host_id
WHERE itemid IS NOT NULL AND clock_utc IS NOT NULL AND isfinite(value)
GROUP BY ALL
