SELECT hostid AS host_id, itemid AS metric_name,
    date_add(clock_utc, to_hours(8)) AS ts_beijing,
    date_trunc('hour', ts_beijing) AS ts_hour,
    value::VARCHAR::DECIMAL(6, 2) AS metric_value,
    'pct' AS metric_unit
FROM zabbix_export
WHERE value IS NOT NULL
