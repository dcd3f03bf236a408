-- uses: dated_rows
SELECT *
FROM dated_rows r
WHERE NOT EXISTS (
    FROM dated_rows later
    WHERE later.dashboard_id = r.dashboard_id AND later.file_day > r.file_day AND later.fecha = r.fecha
)
