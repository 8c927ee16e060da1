-- uses: host_listings
WITH tickets AS (
    SELECT row_number() OVER () AS row_id, *, (created_at_utc + INTERVAL 8 HOUR)::DATE AS alert_date
    FROM alert_tickets
    WHERE ticket_id IS NOT NULL
)
SELECT ticket_id, alert_date, t.host_id, severity, snapshot_date, datacenter, biz_line
FROM tickets t LEFT JOIN host_listings l ON l.host_id = t.host_id AND snapshot_date <= alert_date
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY snapshot_date DESC) = 1
