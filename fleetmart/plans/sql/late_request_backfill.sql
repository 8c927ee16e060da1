-- A backfill ends with the rows of a full rebuild.
-- uses: requests_with_late_lines as nginx_access, ads_api_availability
SELECT * FROM ads_api_availability
