WITH deciding AS (
    SELECT * FROM ticket_changes
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY change_id DESC) = 1
)
SELECT severity, status, count(*) AS ticket_cnt, count(DISTINCT host_id) AS host_cnt,
    min(created_at_utc) AS oldest_created_utc
FROM deciding
WHERE change_type <> 'D'
GROUP BY ALL
