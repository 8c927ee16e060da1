-- uses: finite_samples
WITH days AS (
    SELECT host_id, local_time::DATE AS stat_date, avg(value) AS mean,
        max(stat_date) OVER (PARTITION BY host_id) AS last_date
    FROM finite_samples
    WHERE metric_name = 'disk_pct' AND value BETWEEN 0 AND 100
    GROUP BY host_id, stat_date
), fits AS (
    SELECT host_id, last_date, count(*) AS day_cnt,
        regr_slope(mean, stat_date - last_date) AS slope,
        regr_intercept(mean, stat_date - last_date) AS level_pct
    FROM days
    WHERE last_date - stat_date < 14
    GROUP BY host_id, last_date
)
SELECT host_id, last_date, day_cnt, if(abs(slope) < 0.000001, 0, slope) AS slope_per_day, level_pct,
    if(slope_per_day > 0, greatest((100 - level_pct) / slope_per_day, 0), NULL) AS days_to_full
FROM fits
WHERE day_cnt >= 3
