-- uses: dated_figures
SELECT dashboard_id, fecha, facility_id, tipo_contratacion, file_day, COLUMNS('^(quantidade|reps)_.*')
FROM dated_figures
WHERE file_day <= DATE '2026-03-29'
QUALIFY file_day = max(file_day) OVER (PARTITION BY dashboard_id, fecha)
