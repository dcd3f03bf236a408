-- The rows of the dated files.
-- uses: snapshot_rows
SELECT dashboard_id, file_day, * EXCLUDE (dashboard_id, file_day, file_name)
FROM snapshot_rows
WHERE file_day IS NOT NULL
