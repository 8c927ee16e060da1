-- uses: finite_samples
SELECT host_id, metric_name, clock_utc AS latest_utc, value AS latest_value,
    clock_utc + INTERVAL 2 HOUR < max(clock_utc) OVER () AS silent
FROM finite_samples
QUALIFY row_number() OVER (
    PARTITION BY host_id, metric_name ORDER BY clock_utc DESC, value DESC
) = 1
