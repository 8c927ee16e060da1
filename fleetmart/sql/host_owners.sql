-- One datacenter and business line per listed host.
SELECT host_id, datacenter, biz_line
FROM host_meta
WHERE host_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY host_id ORDER BY datacenter NULLS LAST, biz_line NULLS LAST
) = 1
