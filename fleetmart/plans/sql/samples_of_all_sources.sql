-- The metric feed together with the main metrics of the other sources, where they fit the detail.
-- uses: ingest_monitor_history, ingest_timeseries_export
SELECT * FROM zabbix_export
UNION ALL
SELECT * FROM (
    SELECT hostid, itemid, clock_utc, value FROM ingest_monitor_history
    UNION ALL SELECT hostid, itemid, clock_utc, value FROM ingest_timeseries_export
)
WHERE itemid IN ('cpu_pct', 'mem_pct', 'disk_pct', 'net_in_kbps')
    AND abs(try_cast(value::VARCHAR AS DECIMAL(30, 2))) < 10000
