-- Delivered lines with their fields and verdict.
WITH layouts(feed, width, time_at, time_spelling, number_at, number_spelling) AS (
    VALUES
        ('host_meta', 5, NULL, NULL, NULL, NULL),
        ('zabbix_export', 4, 3, '\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d(\.\d+)?', 4, '-?\d+(\.\d+)?'),
        ('nginx_access', 6, 2, '\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d(\.\d+)?Z', 6, '-?\d+'),
        ('alert_tickets', 7, 2, '\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d(\.\d+)?', 7, '-?\d+')
), split AS (
    SELECT line_id, feed,
        regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
        list_transform(
            regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        ) AS fields
    FROM feed_lines
    WHERE line_no > 1
)
SELECT line_id, feed, fields,
    CASE
        WHEN NOT well_quoted OR width IS DISTINCT FROM len(fields) THEN 'bad_fields'
        WHEN fields[time_at] IS NOT NULL AND (
            NOT regexp_full_match(fields[time_at], time_spelling)
            OR fields[time_at][12:13] > '23'
            OR try_cast(fields[time_at] AS TIMESTAMP) IS NULL
        ) THEN 'bad_time'
        WHEN fields[number_at] IS NOT NULL AND (
            NOT regexp_full_match(fields[number_at], number_spelling)
            OR feed <> 'zabbix_export' AND try_cast(fields[number_at] AS BIGINT) IS NULL
        ) THEN 'bad_number'
        ELSE 'ok'
    END AS verdict
FROM split LEFT JOIN layouts USING (feed)
