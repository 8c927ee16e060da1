-- uses: judged_lines
WITH samples AS (
    SELECT *, false AS is_late FROM zabbix_export
    UNION ALL
    SELECT fields[1], fields[2],
        try_cast(fields[3] AS TIMESTAMP), try_cast(fields[4] AS DOUBLE), true
    FROM judged_lines
    WHERE feed = 'zabbix_export' AND verdict = 'ok'
), detail AS (
    SELECT *, value::VARCHAR::DECIMAL(6, 2) AS rounded FROM samples WHERE value IS NOT NULL
)
SELECT (clock_utc + INTERVAL 8 HOUR)::DATE AS stat_date, hostid AS host_id, itemid AS metric_name,
    avg(rounded) AS avg_value, max(rounded) AS max_value, min(rounded) AS min_value,
    quantile_cont(rounded::DOUBLE, 0.95) AS p95_value,
    count(*) AS sample_cnt,
    count(*) FILTER (is_late) AS late_cnt
FROM detail
GROUP BY ALL
