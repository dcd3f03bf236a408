-- uses: dated_figures
WITH changes AS (
    FROM dated_figures
    QUALIFY figure IS DISTINCT FROM
            lag(figure) OVER (PARTITION BY dashboard_id, fecha, facility_id, tipo_contratacion ORDER BY file_day)
)
SELECT dashboard_id, fecha, facility_id, tipo_contratacion, (row_number() OVER in_order)::INTEGER AS version_no,
       file_day AS valid_from, lead(file_day) OVER in_order AS valid_to, COLUMNS('^(quantidade|reps)_.*')
FROM changes
WINDOW in_order AS (PARTITION BY dashboard_id, fecha, facility_id, tipo_contratacion ORDER BY file_day)
