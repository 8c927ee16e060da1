-- uses: dws_nginx_daily
SELECT * FROM dws_nginx_daily
