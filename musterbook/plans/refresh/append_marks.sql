-- Each dashboard's history file and mark in the truncate_append refresh. The mark is null if the dashboard fails.
-- uses: snapshot_documents
SELECT dashboard_id, file_name AS source_file,
       CASE WHEN file_name IS NULL THEN DATE '2026-03-02' ELSE data_end END AS mark
FROM (SELECT DISTINCT dashboard_id FROM dashboard_facility)
LEFT JOIN (
    FROM snapshot_documents
    WHERE file_day BETWEEN DATE '2026-03-25' AND DATE '2026-03-31'
    QUALIFY row_number() OVER (PARTITION BY dashboard_id ORDER BY file_day DESC) = 1
) USING (dashboard_id)
