-- The true figures that the alert sketches estimate.
-- uses: placed_tickets
WITH periods AS (
    SELECT *, unnest(['week', 'month', 'all']) AS grain,
        unnest([date_trunc('week', local_time), date_trunc('month', local_time), NULL]) AS since
    FROM placed_tickets
)
SELECT grain, since::DATE AS period_start, datacenter,
    count(*) AS alert_cnt, count(DISTINCT host_id) AS affected_host_est
FROM periods
GROUP BY ALL
