-- Complete samples with a finite value, and their local time.
SELECT hostid AS host_id, itemid AS metric_name, clock_utc, value,
    clock_utc + INTERVAL 8 HOUR AS local_time
FROM zabbix_export
WHERE hostid IS NOT NULL AND itemid IS NOT NULL AND clock_utc IS NOT NULL AND isfinite(value)
