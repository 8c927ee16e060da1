SELECT * EXCLUDE (value),
    if(value BETWEEN 0 AND 100, value, NULL) AS value_cleaned,
    hostid AS host_id_raw,
    format('H{}***', hostid[2:3]) AS host_id_masked
FROM zabbix_export
WHERE value IS NOT NULL
