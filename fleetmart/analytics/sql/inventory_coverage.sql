WITH listed AS (SELECT host_id, count(*) AS n FROM host_meta GROUP BY ALL),
sampled AS (
    SELECT hostid AS host_id, count(*) AS n, max(clock_utc) AS last_sample_utc
    FROM zabbix_export GROUP BY ALL
),
ticketed AS (SELECT host_id, count(*) AS n FROM alert_tickets GROUP BY ALL)
SELECT host_id,
    ifnull(listed.n, 0) AS listed_cnt,
    ifnull(sampled.n, 0) AS sample_cnt,
    ifnull(ticketed.n, 0) AS ticket_cnt,
    last_sample_utc,
    CASE
        WHEN listed_cnt = 0 THEN 'unlisted'
        WHEN sample_cnt = 0 THEN 'unmonitored'
        WHEN listed_cnt > 1 THEN 'repeated'
        ELSE 'ok'
    END AS finding
FROM listed FULL JOIN sampled USING (host_id) FULL JOIN ticketed USING (host_id)
WHERE host_id IS NOT NULL
