-- uses: hourly_means
WITH reach AS (
    SELECT *, lead(ts_hour) OVER (PARTITION BY host_id, metric_name ORDER BY ts_hour) AS next_hour
    FROM hourly_means
), steps AS (
    SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS step FROM reach
)
SELECT * FROM hourly_means
UNION ALL
SELECT host_id, metric_name, ts_hour + to_hours(step), avg_value, 0
FROM steps
WHERE ts_hour + to_hours(step) < next_hour
