WITH tickets AS (
    SELECT *, date_add(created_at_utc, to_hours(8)) AS created_at
    FROM alert_tickets
    WHERE ticket_id IS NOT NULL
)
SELECT ticket_id, created_at, created_at::DATE AS alert_date, host_id, datacenter, biz_line,
    alert_type, severity, status, duration_min
FROM tickets LEFT JOIN host_meta USING (host_id)
