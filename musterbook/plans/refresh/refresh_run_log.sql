-- uses: refresh_plan, replacing_rows, refresh_replace_dates, append_marks, appended_rows, refresh_truncate_append
-- uses: snapshot_rows
WITH counted AS (
    SELECT dashboard_id, 'replace_dates' AS mode, source_file, mark,
           (SELECT count(*) FROM replacing_rows r WHERE r.dashboard_id = p.dashboard_id) AS computed,
           (SELECT count(*) FROM refresh_replace_dates r WHERE r.dashboard_id = p.dashboard_id) AS merged,
           (SELECT max(data_end) FROM refresh_replace_dates r WHERE r.dashboard_id = p.dashboard_id) AS last_day
    FROM refresh_plan p
    UNION ALL
    SELECT dashboard_id, 'truncate_append', source_file, mark,
           (SELECT count(*) FROM appended_rows r WHERE r.dashboard_id = p.dashboard_id),
           (SELECT count(*) FROM refresh_truncate_append r WHERE r.dashboard_id = p.dashboard_id),
           (SELECT max(data_end) FROM refresh_truncate_append r WHERE r.dashboard_id = p.dashboard_id)
    FROM append_marks p
)
SELECT dashboard_id, mode,
       CASE WHEN mark IS NULL THEN 'failed' WHEN mark >= DATE '2026-03-31' THEN 'up_to_date'
            WHEN computed = 0 THEN 'no_new_rows' ELSE 'refreshed' END AS status,
       CASE WHEN mark IS NOT NULL THEN (
           SELECT count(*) FROM snapshot_rows h WHERE h.dashboard_id = c.dashboard_id AND h.file_name = c.source_file
       ) END AS history_rows,
       CASE WHEN mark IS NOT NULL THEN computed END AS new_rows,
       status = 'refreshed' OR (mode = 'replace_dates' AND status <> 'failed') AS published,
       CASE WHEN published THEN merged END AS merged_rows,
       CASE WHEN published THEN coalesce(last_day, DATE '2026-03-31') END AS data_end
FROM counted c
