-- uses: refresh_plan, refresh_replace_dates, snapshot_validate
WITH written AS (
    SELECT dashboard_id, unnest(['data_2026-04-01.json', 'data.json']) AS file_name, true AS published,
           count(fecha) AS row_count, coalesce(max(data_end), DATE '2026-03-31') AS data_end
    FROM refresh_plan
    LEFT JOIN refresh_replace_dates USING (dashboard_id)
    WHERE decision <> 'fail'
    GROUP BY dashboard_id
)
FROM written
UNION ALL
SELECT dashboard_id, file_name, false, row_count - bad_date_rows, data_end
FROM snapshot_validate
ANTI JOIN written USING (dashboard_id, file_name)
