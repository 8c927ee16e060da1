SELECT DISTINCT * FROM zabbix_export
WHERE hostid IS NOT NULL AND itemid IS NOT NULL AND clock_utc IS NOT NULL
