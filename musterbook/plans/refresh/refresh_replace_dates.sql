-- uses: refresh_plan, snapshot_rows, replacing_rows
WITH merged AS (
    FROM replacing_rows
    UNION ALL BY NAME
    SELECT h.* EXCLUDE (file_name, row_index, file_day)
    FROM snapshot_rows h
    JOIN refresh_plan p ON p.dashboard_id = h.dashboard_id AND p.source_file = h.file_name
    WHERE NOT EXISTS (FROM replacing_rows n WHERE n.dashboard_id = h.dashboard_id AND n.fecha = h.fecha)
)
SELECT merged.*,
       CASE WHEN decision = 'skip' THEN mark ELSE max(fecha) OVER (PARTITION BY dashboard_id) END AS data_end
FROM merged
JOIN refresh_plan USING (dashboard_id)
