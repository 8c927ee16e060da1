WITH samples AS (
    SELECT list_filter(label_pairs, lambda pair: pair.name = '__name__')[1].value AS counter,
        list_filter(label_pairs, lambda pair: pair.name = 'host_id')[1].value AS host_id,
        list_filter(label_pairs, lambda pair: pair.name = 'device')[1].value AS device,
        unnest(samples, recursive := true)
    FROM timeseries_export
), steps AS (
    SELECT host_id, device, ts_ms, max(value) AS reading,
        lag(max(value)) OVER (PARTITION BY host_id, device ORDER BY ts_ms) AS previous
    FROM samples
    WHERE counter = 'net_in_bytes_total' AND host_id IS NOT NULL AND ts_ms IS NOT NULL
        AND isfinite(value)
    GROUP BY host_id, device, ts_ms
)
SELECT (make_timestamp(ts_ms * 1000) + INTERVAL 8 HOUR)::DATE AS stat_date, host_id, device,
    sum(if(reading < previous, reading, reading - previous)) AS increase_bytes,
    count(*) AS step_cnt,
    count(*) FILTER (reading < previous) AS restart_cnt
FROM steps
WHERE previous IS NOT NULL
GROUP BY ALL
