-- The tickets that the recovery model scores, and how long the resolved ones took.
SELECT ticket_id, created_at_utc,
    if(status = '已解决' AND duration_min >= 0, duration_min, NULL) AS actual_min
FROM (SELECT DISTINCT * FROM alert_tickets)
WHERE ticket_id IS NOT NULL AND created_at_utc + INTERVAL 8 HOUR >= DATE '2026-03-01'
