-- uses: snapshot_documents, snapshot_elements
SELECT dashboard_id, file_name, shape, count(row_index) AS row_count,
       count(row_index) - count(fecha) AS bad_date_rows,
       count(fecha) - count(DISTINCT (fecha, facility_id, tipo_contratacion)) FILTER (fecha IS NOT NULL)
           AS repeated_rows,
       count(fecha) FILTER (coalesce(quantidade_hc_solicitado_total::VARCHAR, 'null') = 'null'
                            AND coalesce(quantidade_hc_rosterizado_total::VARCHAR, 'null') = 'null') AS old_layout_rows,
       max(fecha) AS max_fecha, data_end,
       (shape = 'wrapped' AND bad_date_rows = 0 AND repeated_rows = 0 AND data_end = max_fecha) IS TRUE AS sound
FROM (SELECT * EXCLUDE (elements) FROM snapshot_documents)
LEFT JOIN snapshot_elements USING (dashboard_id, file_name)
GROUP BY dashboard_id, file_name, shape, data_end
