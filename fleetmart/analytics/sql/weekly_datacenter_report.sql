-- uses: cpu_samples, placed_tickets, host_owners
WITH events AS (
    SELECT local_time, datacenter, host_id, value
    FROM cpu_samples LEFT JOIN host_owners USING (host_id)
    UNION ALL BY NAME
    SELECT local_time, datacenter, ticket_id, severity FROM placed_tickets
), weeks AS (
    SELECT date_trunc('week', local_time)::DATE AS week_start, datacenter,
        count(DISTINCT host_id) AS host_cnt,
        avg(value) AS avg_cpu_pct,
        100 * avg((value < 80)::INTEGER) AS availability_pct,
        count(ticket_id) AS alert_cnt,
        count(*) FILTER (severity IN ('P0', 'P1')) AS severe_cnt
    FROM events
    GROUP BY ALL
)
SELECT w.*, w.alert_cnt - earlier.alert_cnt AS alert_change
FROM weeks w LEFT JOIN weeks earlier
    ON earlier.week_start = w.week_start - 7
    AND earlier.datacenter IS NOT DISTINCT FROM w.datacenter
