-- uses: starting_tickets
WITH deciding AS (
    SELECT * FROM ticket_changes
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY change_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_change_id FROM starting_tickets ANTI JOIN deciding USING (ticket_id)
UNION ALL
SELECT * EXCLUDE (change_id, change_type, changed_at_utc), change_id
FROM deciding
WHERE change_type <> 'D'
