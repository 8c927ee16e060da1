-- One row for each exported ticket id.
SELECT * FROM alert_tickets
WHERE ticket_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ticket_id
    ORDER BY duration_min DESC NULLS LAST, created_at_utc DESC NULLS LAST,
        host_id DESC NULLS LAST, alert_type DESC NULLS LAST, severity DESC NULLS LAST,
        status DESC NULLS LAST
) = 1
