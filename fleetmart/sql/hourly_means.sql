-- Each series' mean per local hour.
-- uses: finite_samples
SELECT host_id, metric_name, date_trunc('hour', local_time) AS ts_hour,
    avg(value) AS avg_value, count(*) AS sample_cnt
FROM finite_samples
GROUP BY ALL
