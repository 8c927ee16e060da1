-- uses: hourly_means
WITH levels AS (
    SELECT *, median(avg_value) OVER same_hour AS baseline
    FROM hourly_means
    WINDOW same_hour AS (PARTITION BY host_id, metric_name, hour(ts_hour))
    QUALIFY count(*) OVER same_hour >= 7
), spreads AS (
    SELECT *, median(abs(avg_value - baseline)) OVER (
        PARTITION BY host_id, metric_name, hour(ts_hour)
    ) AS spread
    FROM levels
)
SELECT host_id, metric_name, ts_hour, avg_value, baseline, spread,
    0.6745 * (avg_value - baseline) / spread AS score
FROM spreads
WHERE spread >= 0.000001 AND abs(round(score, 9)) > 3.5
