-- Tickets with an id, a host and a time, with their local time and datacenter.
-- uses: host_owners
SELECT t.*, created_at_utc + INTERVAL 8 HOUR AS local_time, datacenter
FROM alert_tickets t LEFT JOIN host_owners USING (host_id)
WHERE ticket_id IS NOT NULL AND t.host_id IS NOT NULL AND created_at_utc IS NOT NULL
