-- uses: placed_tickets
WITH RECURSIVE tickets AS (
    SELECT * FROM placed_tickets
    QUALIFY row_number() OVER (
        PARTITION BY ticket_id ORDER BY created_at_utc, host_id, alert_type NULLS LAST
    ) = 1
), links(source, target) AS MATERIALIZED (
    SELECT a.ticket_id, b.ticket_id
    FROM tickets a JOIN tickets b ON b.created_at_utc
        BETWEEN a.created_at_utc - INTERVAL 10 MINUTE AND a.created_at_utc + INTERVAL 10 MINUTE
    WHERE a.host_id = b.host_id OR a.datacenter = b.datacenter AND a.alert_type = b.alert_type
), reached(origin, other) AS (
    SELECT ticket_id, ticket_id FROM tickets
    UNION
    SELECT origin, target FROM reached JOIN links ON other = source
)
SELECT origin AS ticket_id, min(other) AS incident_id, count(*) AS ticket_cnt,
    count(DISTINCT host_id) AS host_cnt, min(created_at_utc) AS started_utc
FROM reached JOIN tickets ON other = tickets.ticket_id
GROUP BY origin
