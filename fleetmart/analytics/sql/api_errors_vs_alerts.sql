-- uses: api_requests, placed_tickets
WITH traffic AS (
    SELECT date_trunc('hour', local_time) AS ts_hour,
        count(*) AS requests, count(*) FILTER (status >= 500) AS errors
    FROM api_requests
    GROUP BY ALL
), severe AS (
    SELECT *, date_trunc('hour', local_time) AS ts_hour,
        count(DISTINCT ticket_id) OVER (PARTITION BY ts_hour, datacenter) AS in_datacenter
    FROM placed_tickets
    WHERE severity IN ('P0', 'P1')
), alerts AS (
    SELECT ts_hour, count(DISTINCT ticket_id) AS tickets, count(DISTINCT host_id) AS hosts,
        first(datacenter ORDER BY in_datacenter DESC, datacenter)
            FILTER (datacenter IS NOT NULL) AS top_datacenter
    FROM severe
    GROUP BY ALL
)
SELECT ts_hour, ifnull(requests, 0) AS req_cnt, ifnull(errors, 0) AS err5xx_cnt,
    ifnull(tickets, 0) AS severe_cnt, ifnull(hosts, 0) AS host_cnt, top_datacenter
FROM traffic FULL JOIN alerts USING (ts_hour)
