-- uses: valid_samples_with_late_lines as zabbix_export, mart_figures
SELECT * FROM mart_figures
