-- The request feed together with its good late lines.
-- uses: judged_lines
SELECT * FROM nginx_access
UNION ALL
SELECT fields[1], try_cast(fields[2] AS TIMESTAMP), fields[3], fields[4], fields[5],
    try_cast(fields[6] AS BIGINT)
FROM judged_lines
WHERE feed = 'nginx_access' AND verdict = 'ok'
