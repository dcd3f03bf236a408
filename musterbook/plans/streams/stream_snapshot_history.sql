-- uses: merge_replace_dates, dated_rows
SELECT dashboard_id, fecha, file_day, publications, count(*) AS row_count,
       sum(COLUMNS('^(quantidade|reps)_.*')) AS "\0"
FROM merge_replace_dates
JOIN (SELECT dashboard_id, fecha, count(DISTINCT file_day) AS publications FROM dated_rows GROUP BY ALL)
USING (dashboard_id, fecha)
GROUP BY ALL
