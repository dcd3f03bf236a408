-- uses: snapshot_rows
SELECT dashboard_id, facility_id, count(*) AS row_count, min(fecha) AS first_day, max(fecha) AS last_day,
       sum(COLUMNS('^(quantidade|reps)_.*')) AS "\0"
FROM snapshot_rows
WHERE file_name = 'data.json'
GROUP BY ALL
