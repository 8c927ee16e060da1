WITH samples AS (
    SELECT block_id, label_pairs, generate_subscripts(samples, 1) AS sample_no,
        unnest(samples) AS reading
    FROM (SELECT DISTINCT ON (block_id) * FROM timeseries_export)
)
SELECT block_id, sample_no::INTEGER AS sample_no,
    list_filter(label_pairs, lambda pair: pair.name = 'host_id')[1].value AS hostid,
    list_filter(label_pairs, lambda pair: pair.name = '__name__')[1].value AS itemid,
    make_timestamp(reading.ts_ms * 1000) AS clock_utc,
    CASE WHEN isfinite(reading.value) THEN reading.value END AS value
FROM samples
