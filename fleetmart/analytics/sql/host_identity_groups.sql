WITH RECURSIVE listings AS (
    SELECT DISTINCT host_id,
        nullif(translate(
            trim(COLUMNS(['host_name', 'ip']), ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ), '')
    FROM (FROM host_meta UNION ALL BY NAME FROM host_snapshots)
    WHERE host_id IS NOT NULL
), links(source, target) AS (
    SELECT a.host_id, b.host_id FROM listings a JOIN listings b USING (ip)
    UNION
    SELECT a.host_id, b.host_id FROM listings a JOIN listings b USING (host_name)
), reached(host_id, other) AS (
    SELECT host_id, host_id FROM listings
    UNION
    SELECT host_id, target FROM reached JOIN links ON other = source
)
SELECT host_id, min(other) AS machine_id, count(DISTINCT other) AS id_cnt FROM reached GROUP BY ALL
