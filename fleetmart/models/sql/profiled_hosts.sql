-- The hosts that are clustered, and the mean of their 24 hourly means.
-- uses: cpu_samples
SELECT host_id, avg(mean) AS mean_cpu_pct
FROM (SELECT host_id, hour(local_time), avg(value) AS mean FROM cpu_samples GROUP BY ALL)
GROUP BY ALL
HAVING count(*) = 24
