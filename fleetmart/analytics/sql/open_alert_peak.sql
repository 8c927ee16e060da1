-- The level can peak only when a ticket opens or a day begins, so those moments are counted.
-- uses: placed_tickets
WITH spans AS (
    SELECT datacenter, local_time AS opened, local_time + to_minutes(max(duration_min)) AS closed
    FROM placed_tickets
    WHERE duration_min BETWEEN 1 AND 525600
    GROUP BY ticket_id, host_id, local_time, datacenter
), moments AS (
    SELECT datacenter, opened AS moment FROM spans
    UNION
    SELECT datacenter, unnest(range(opened::DATE::TIMESTAMP, closed, INTERVAL 1 DAY)) FROM spans
), levels AS (
    SELECT m.datacenter, moment, count(*) AS open_cnt, count(*) FILTER (opened = moment) AS opening
    FROM moments m JOIN spans s
        ON s.datacenter IS NOT DISTINCT FROM m.datacenter AND opened <= moment AND moment < closed
    GROUP BY ALL
)
SELECT moment::DATE AS stat_date, datacenter, sum(opening)::BIGINT AS opened_cnt,
    max(open_cnt) AS peak_open, first(moment ORDER BY open_cnt DESC, moment) AS peak_at
FROM levels
GROUP BY ALL
