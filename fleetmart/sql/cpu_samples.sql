-- Complete CPU samples whose value is a possible percentage.
-- uses: finite_samples
SELECT * FROM finite_samples WHERE metric_name = 'cpu_pct' AND value BETWEEN 0 AND 100
