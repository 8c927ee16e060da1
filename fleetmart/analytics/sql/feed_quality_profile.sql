WITH fields AS (
    SELECT 'host_meta' AS feed, * FROM (SELECT COLUMNS(*)::VARCHAR FROM host_meta)
    UNPIVOT (field FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'zabbix_export', * FROM (
        -- 0.0 and -0.0 are spelt differently but are one value.
        SELECT hostid, itemid, clock_utc::VARCHAR AS clock_utc,
            if(value = 0, 0, value)::VARCHAR AS value
        FROM zabbix_export
    ) UNPIVOT (field FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'nginx_access', * FROM (SELECT COLUMNS(*)::VARCHAR FROM nginx_access)
    UNPIVOT (field FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'alert_tickets', * FROM (SELECT COLUMNS(*)::VARCHAR FROM alert_tickets)
    UNPIVOT (field FOR column_name IN (COLUMNS(*)))
), sizes(feed, row_cnt, distinct_rows) AS (
    SELECT 'host_meta', count(*), count(DISTINCT t) FROM host_meta t
    UNION ALL SELECT 'zabbix_export', count(*), count(DISTINCT t) FROM zabbix_export t
    UNION ALL SELECT 'nginx_access', count(*), count(DISTINCT t) FROM nginx_access t
    UNION ALL SELECT 'alert_tickets', count(*), count(DISTINCT t) FROM alert_tickets t
), names AS (
    SELECT table_name AS feed, column_name FROM information_schema.columns
)
SELECT feed, column_name, row_cnt,
    row_cnt - count(field) AS null_cnt,
    count(DISTINCT field) AS distinct_cnt,
    count(*) FILTER (field LIKE ' %' OR field LIKE '% ') AS padded_cnt,
    row_cnt - distinct_rows AS repeated_row_cnt
FROM sizes JOIN names USING (feed) LEFT JOIN fields USING (feed, column_name)
GROUP BY feed, column_name, row_cnt, distinct_rows
