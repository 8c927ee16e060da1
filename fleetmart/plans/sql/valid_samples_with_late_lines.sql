-- The samples of the feed and of its good late lines, where their value is in range.
-- uses: judged_lines
SELECT * FROM (
    SELECT * FROM zabbix_export
    UNION ALL
    SELECT fields[1], fields[2], try_cast(fields[3] AS TIMESTAMP), try_cast(fields[4] AS DOUBLE)
    FROM judged_lines
    WHERE feed = 'zabbix_export' AND verdict = 'ok'
)
WHERE value BETWEEN 0 AND 100
