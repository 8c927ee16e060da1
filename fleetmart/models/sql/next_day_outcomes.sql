-- The host-days that the risk model scores, and whether an alert followed.
-- uses: cpu_samples, placed_tickets
SELECT stat_date, host_id,
    EXISTS (
        FROM placed_tickets t WHERE t.host_id = d.host_id AND t.local_time::DATE = stat_date + 1
    ) AS alerted_next_day
FROM (SELECT DISTINCT local_time::DATE AS stat_date, host_id FROM cpu_samples) d
WHERE stat_date >= DATE '2026-03-01'
