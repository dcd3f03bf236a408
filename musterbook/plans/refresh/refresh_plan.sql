-- uses: snapshot_documents, snapshot_validate
WITH chosen AS (
    SELECT v.*
    FROM snapshot_validate v
    JOIN snapshot_documents USING (dashboard_id, file_name)
    WHERE (file_day BETWEEN DATE '2026-03-25' AND DATE '2026-03-31' OR file_name = 'data.json')
      AND (v.shape = 'unreadable' OR max_fecha IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY dashboard_id ORDER BY file_day DESC NULLS LAST) = 1
), marks AS (
    SELECT dashboard_id, file_name AS source_file,
           CASE WHEN shape IS DISTINCT FROM 'unreadable'
                THEN coalesce(data_end, max_fecha, DATE '2026-01-01') END AS mark
    FROM (SELECT DISTINCT dashboard_id FROM dashboard_facility)
    LEFT JOIN chosen USING (dashboard_id)
)
SELECT dashboard_id, source_file,
       CASE WHEN mark IS NULL THEN 'fail' WHEN mark >= DATE '2026-03-31' THEN 'skip' ELSE 'compute' END AS decision,
       mark,
       CASE WHEN decision = 'compute' THEN mark + 1 END AS dt_start,
       CASE WHEN decision = 'compute' THEN DATE '2026-03-31' END AS dt_end,
       CASE decision WHEN 'compute' THEN DATE '2026-03-31' - mark WHEN 'skip' THEN 0 END::INTEGER AS missing_days
FROM marks
