-- uses: host_listings
WITH exports AS (
    SELECT snapshot_date, row_number() OVER in_order AS export_no,
        lead(snapshot_date) OVER in_order AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM host_snapshots)
    WINDOW in_order AS (ORDER BY snapshot_date)
), runs AS (
    SELECT *, export_no - row_number() OVER (
        PARTITION BY host_id, datacenter, biz_line ORDER BY export_no
    ) AS run
    FROM host_listings JOIN exports USING (snapshot_date)
)
SELECT host_id,
    row_number() OVER (PARTITION BY host_id ORDER BY min(snapshot_date))::INTEGER AS version_no,
    datacenter, biz_line,
    min(snapshot_date) AS valid_from,
    last(next_date ORDER BY snapshot_date) AS valid_to
FROM runs
GROUP BY host_id, datacenter, biz_line, run
