-- The rows that the replace_dates refresh computes.
-- uses: refresh_plan, dashboard_rows
-- swaps: first_day for first_published_day
SELECT dashboard_rows.*
FROM dashboard_rows
JOIN refresh_plan USING (dashboard_id)
WHERE fecha > mark
