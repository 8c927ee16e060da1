-- uses: ads_api_availability
SELECT row_number() OVER (ORDER BY req_cnt DESC, log_date, url)::INTEGER AS row_no,
    * EXCLUDE (log_date)
FROM ads_api_availability
QUALIFY row_no <= 10
