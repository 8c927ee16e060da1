-- uses: cpu_samples
WITH overloaded AS (
    SELECT host_id, date_trunc('hour', local_time) AS ts_hour,
        avg(value) AS mean, max(value) AS peak
    FROM cpu_samples
    GROUP BY ALL
    HAVING round(mean, 9) >= 80
), starts AS (
    SELECT *, lag(ts_hour) OVER (PARTITION BY host_id ORDER BY ts_hour)
        IS DISTINCT FROM ts_hour - INTERVAL 1 HOUR AS opens
    FROM overloaded
), episodes AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY host_id ORDER BY ts_hour) AS episode
    FROM starts
)
SELECT host_id, min(ts_hour) AS start_hour, max(ts_hour) + INTERVAL 1 HOUR AS end_hour,
    count(*) AS hour_cnt, avg(mean) AS avg_cpu_pct, max(peak) AS peak_cpu_pct
FROM episodes
GROUP BY host_id, episode
HAVING hour_cnt >= 3
