-- uses: coverage_report
WITH items AS (
    SELECT fecha, facility_id, tipo_contratacion, to_json(coverage_report)::VARCHAR AS item FROM coverage_report
)
SELECT dashboard_id, count(item) AS row_count, coalesce(max(fecha), DATE '2026-03-31') AS data_end,
       concat('[', string_agg(item, ',' ORDER BY fecha, facility_id, coalesce(tipo_contratacion, 'None'),
                                                 tipo_contratacion NULLS FIRST), ']') AS payload
FROM (SELECT DISTINCT * FROM dashboard_facility)
LEFT JOIN items USING (facility_id)
GROUP BY dashboard_id
