-- uses: dashboard_rows
SELECT *, max(fecha) OVER (PARTITION BY dashboard_id) AS data_end
FROM dashboard_rows
