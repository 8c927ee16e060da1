-- uses: dwd_host_metric_dtl
SELECT host_id, metric_name, ts_beijing, ts_hour,
    metric_value::DOUBLE * ifnull(factor, 1) AS metric_value, unit AS metric_unit
FROM dwd_host_metric_dtl LEFT JOIN metric_units USING (metric_name)
