-- uses: ingest_monitor_history, ingest_timeseries_export
WITH samples AS (
    SELECT 'feed' AS origin, * FROM zabbix_export
    UNION ALL SELECT 'monitor', hostid, itemid, clock_utc, value FROM ingest_monitor_history
    UNION ALL SELECT 'blocks', hostid, itemid, clock_utc, value FROM ingest_timeseries_export
), detail AS (
    SELECT *, value::VARCHAR::DECIMAL(6, 2) AS rounded
    FROM samples
    WHERE hostid IS NOT NULL AND clock_utc IS NOT NULL AND value BETWEEN 0 AND 100
        AND itemid IN ('cpu_pct', 'mem_pct', 'disk_pct')
)
SELECT (clock_utc + INTERVAL 8 HOUR)::DATE AS stat_date, hostid AS host_id, itemid AS metric_name,
    avg(rounded) AS avg_value, max(rounded) AS max_value, min(rounded) AS min_value,
    count(*) AS sample_cnt, count(DISTINCT origin)::INTEGER AS source_cnt
FROM detail
GROUP BY ALL
