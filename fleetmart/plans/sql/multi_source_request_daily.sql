-- uses: requests_of_all_sources as nginx_access, dws_nginx_daily
SELECT * FROM dws_nginx_daily
