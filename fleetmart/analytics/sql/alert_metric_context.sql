-- uses: placed_tickets, cpu_samples
WITH tickets AS (
    SELECT DISTINCT ticket_id, host_id, created_at_utc FROM placed_tickets
), recent AS (
    SELECT t.*, count(value) AS sample_cnt, avg(value) AS avg_cpu_pct, max(value) AS max_cpu_pct
    FROM tickets t LEFT JOIN cpu_samples s ON s.host_id = t.host_id
        AND clock_utc > created_at_utc - INTERVAL 3 HOUR AND clock_utc <= created_at_utc
    GROUP BY ALL
), readings AS (
    SELECT host_id, clock_utc, max(value) AS value FROM cpu_samples GROUP BY ALL
)
SELECT t.*, clock_utc AS last_sample_utc, value AS last_cpu_pct
FROM recent t ASOF LEFT JOIN readings r ON r.host_id = t.host_id AND created_at_utc >= clock_utc
