-- uses: judged_lines
SELECT line_id, feed, verdict FROM judged_lines
