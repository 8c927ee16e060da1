-- uses: ads_host_availability
SELECT row_number() OVER (ORDER BY stat_date NULLS LAST)::INTEGER AS row_no, * EXCLUDE (host_id)
FROM ads_host_availability
WHERE host_id = 'H00001'
