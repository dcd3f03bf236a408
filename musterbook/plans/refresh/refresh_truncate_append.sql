-- uses: append_marks, appended_rows, snapshot_rows
SELECT *, max(fecha) OVER (PARTITION BY dashboard_id) AS data_end
FROM (
    FROM appended_rows
    UNION ALL BY NAME
    SELECT h.* EXCLUDE (file_name, row_index, file_day)
    FROM snapshot_rows h
    JOIN append_marks m ON m.dashboard_id = h.dashboard_id AND m.source_file = h.file_name
    WHERE fecha <= mark AND h.dashboard_id IN (SELECT dashboard_id FROM appended_rows)
)
