-- uses: cpu_samples, placed_tickets
WITH hours AS (
    SELECT host_id, date_trunc('hour', clock_utc) AS hour_utc,
        count(*) AS sample_cnt, avg(value) AS avg_cpu_pct
    FROM cpu_samples
    GROUP BY ALL
)
SELECT * FROM hours h
WHERE round(avg_cpu_pct, 9) >= 80 AND NOT EXISTS (
    FROM placed_tickets t
    WHERE t.host_id = h.host_id
        AND created_at_utc >= hour_utc - INTERVAL 1 HOUR
        AND created_at_utc < hour_utc + INTERVAL 2 HOUR
)
