-- uses: samples_of_all_sources as zabbix_export, requests_of_all_sources as nginx_access
-- uses: mart_figures
SELECT * FROM mart_figures
