-- Each key of each dated file with its repeated rows added up; figure packs the seven sums into one value.
-- uses: dated_rows
SELECT *, list_value(*COLUMNS('^(quantidade|reps)_.*')) AS figure
FROM (
    SELECT dashboard_id, file_day, fecha, facility_id, tipo_contratacion, sum(COLUMNS('^(quantidade|reps)_.*')) AS "\0"
    FROM dated_rows
    GROUP BY ALL
)
