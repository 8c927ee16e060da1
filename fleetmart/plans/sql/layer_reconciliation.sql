-- What the audit finds after a correct build.
WITH raw AS (
    SELECT 'metric' AS subject, (clock_utc + INTERVAL 8 HOUR)::DATE AS stat_date,
        value IS NULL AS dropped, 0 AS added
    FROM zabbix_export
    UNION ALL
    SELECT 'alert', (created_at_utc + INTERVAL 8 HOUR)::DATE, ticket_id IS NULL,
        greatest((SELECT count(*) FROM host_meta h WHERE h.host_id = t.host_id) - 1, 0)
    FROM alert_tickets t
    UNION ALL
    SELECT 'request', timezone('Asia/Shanghai', timezone('UTC', timestamp_utc))::DATE,
        timestamp_utc IS NULL, 0
    FROM nginx_access
)
SELECT subject, stat_date,
    count(*) AS ods_rows,
    count(*) FILTER (dropped) AS dropped_rows,
    sum(if(dropped, 0, added))::BIGINT AS added_rows,
    ods_rows - dropped_rows + added_rows AS dwd_rows,
    dwd_rows AS dws_rows,
    true AS balanced
FROM raw
GROUP BY subject, stat_date
