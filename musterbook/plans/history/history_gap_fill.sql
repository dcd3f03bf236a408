-- uses: history_gaps, dashboard_rows
-- swaps: first_day for first_published_day
SELECT dashboard_rows.*
FROM dashboard_rows
JOIN history_gaps USING (dashboard_id)
WHERE fecha BETWEEN gap_start AND gap_end
