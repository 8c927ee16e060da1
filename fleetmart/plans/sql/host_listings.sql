-- One listing per host and export date.
SELECT snapshot_date, host_id, datacenter, biz_line
FROM host_snapshots
WHERE host_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, host_id ORDER BY datacenter NULLS LAST, biz_line NULLS LAST
) = 1
