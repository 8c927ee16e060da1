-- JSON functions respell numbers such as 1e3, so the tests cover those without this statement.
WITH documents AS (
    SELECT line_id, CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS doc FROM log_export
), fields AS (
    SELECT line_id, doc,
        (doc -> '$.http.response.status_code')::VARCHAR AS status_json,
        regexp_extract(
            doc ->> '$."@timestamp"',
            '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:[0-5]\d(?:\.\d+)?)'
                || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
            ['clock', 'sign', 'hours', 'minutes']
        ) AS stamp
    FROM documents
    WHERE json_type(doc) = 'OBJECT'
)
SELECT line_id,
    doc ->> '$.source.ip' AS remote_addr,
    try_cast(stamp.clock AS TIMESTAMP) - to_minutes(coalesce(
        try_cast(stamp.sign || stamp.hours AS INTEGER) * 60
            + try_cast(stamp.sign || stamp.minutes AS INTEGER),
        0
    )) AS timestamp_utc,
    doc ->> '$.http.request.method' AS method,
    doc ->> '$.url.original' AS url,
    doc ->> '$.http.response.bytes' AS bytes,
    CASE WHEN regexp_full_match(status_json, '-?\d+|"\d+"')
        THEN try_cast(trim(status_json, '"') AS BIGINT)
    END AS status
FROM fields
