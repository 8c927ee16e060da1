-- uses: placed_tickets
WITH starts AS (
    SELECT *, ifnull(created_at_utc > lag(created_at_utc) OVER (
        PARTITION BY host_id, alert_type ORDER BY created_at_utc
    ) + INTERVAL 30 MINUTE, true) AS opens
    FROM placed_tickets
), runs AS (
    SELECT *,
        sum(opens::INTEGER) OVER (PARTITION BY host_id, alert_type ORDER BY created_at_utc) AS run
    FROM starts
)
SELECT host_id, alert_type, min(created_at_utc) AS first_utc, max(created_at_utc) AS last_utc,
    count(DISTINCT ticket_id) AS ticket_cnt,
    first(ticket_id ORDER BY created_at_utc, ticket_id) AS first_ticket_id
FROM runs
GROUP BY host_id, alert_type, run
HAVING ticket_cnt >= 3
