-- uses: api_requests
SELECT local_time::DATE AS log_date,
    array_to_string(list_transform(
        string_split(regexp_extract(url, '^[^?#]*'), '/'),
        lambda segment: if(regexp_full_match(segment, '[0-9]+'), '{id}', segment)
    ), '/') AS route,
    count(*) AS req_cnt,
    count(*) FILTER (status >= 500) AS err5xx_cnt,
    count(DISTINCT url) AS url_cnt,
    count(DISTINCT remote_addr) AS client_cnt,
    floor(10000 * (req_cnt - err5xx_cnt) / req_cnt + 0.5) / 100 AS availability_pct
FROM api_requests
GROUP BY log_date, route
