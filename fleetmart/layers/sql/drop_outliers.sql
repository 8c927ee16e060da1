SELECT * FROM zabbix_export WHERE value BETWEEN 0 AND 100 AND NOT isnan(value)
