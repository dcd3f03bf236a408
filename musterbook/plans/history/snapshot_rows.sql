-- A metric's JSON text is cast as it is, after the quotes around a plain decimal number are taken off.
-- uses: snapshot_elements
SELECT dashboard_id, file_name, row_index, file_day, fecha, facility_id, tipo_contratacion,
       coalesce(try_cast(
           regexp_replace(COLUMNS('^(quantidade|reps)_.*')::VARCHAR, '^" *([+-]?(\d+\.?\d*|\.\d+)) *"$', '\1') AS DOUBLE
       ), 0) AS "\0"
FROM snapshot_elements
WHERE fecha IS NOT NULL
