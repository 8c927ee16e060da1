SELECT hostid AS host_id, itemid AS metric_name,
    lag(clock_utc) OVER (PARTITION BY hostid, itemid ORDER BY clock_utc) AS gap_start_utc,
    clock_utc AS gap_end_utc,
    (epoch_us(gap_end_utc) - epoch_us(gap_start_utc)) / 1e6 AS gap_seconds
FROM zabbix_export
WHERE COLUMNS(*) IS NOT NULL
QUALIFY gap_seconds > 90 * 60
