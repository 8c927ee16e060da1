SELECT remote_addr,
    timezone('UTC', timestamp_utc) AS ts_utc,
    timezone('Asia/Shanghai', ts_utc) AS ts_beijing,
    method, url, status,
    CASE
        WHEN regexp_full_match(trim(bytes, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN ifnull(try_cast(round(try_cast(bytes AS DECIMAL(38, 15))) AS BIGINT), 0)
        ELSE 0
    END AS bytes_clean,
    ts_beijing::DATE AS log_date
FROM nginx_access
WHERE timestamp_utc IS NOT NULL
