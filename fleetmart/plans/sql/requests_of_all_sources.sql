-- The access log together with the log collector's requests.
-- uses: ingest_log_export
SELECT * FROM nginx_access UNION ALL SELECT * EXCLUDE (line_id) FROM ingest_log_export
