-- Every list element of every readable file. fecha is null unless it is a real date.
-- uses: snapshot_documents
SELECT dashboard_id, file_name, (position - 1)::INTEGER AS row_index, file_day,
       try_cast(regexp_extract(element ->> '$.fecha', '^\d{4}-\d\d-\d\d$') AS DATE) AS fecha,
       element ->> '$.facility_id' AS facility_id,
       element ->> '$.tipo_contratacion' AS tipo_contratacion,
       element -> '$.quantidade_hc_solicitado_workable' AS quantidade_hc_solicitado_workable,
       element -> '$.quantidade_hc_solicitado_total' AS quantidade_hc_solicitado_total,
       element -> '$.quantidade_hc_rosterizado_workable' AS quantidade_hc_rosterizado_workable,
       element -> '$.quantidade_hc_rosterizado_total' AS quantidade_hc_rosterizado_total,
       element -> '$.reps_presentes_con_turno_con_provider' AS reps_presentes_con_turno_con_provider,
       element -> '$.reps_presentes_con_turno_sin_provider' AS reps_presentes_con_turno_sin_provider,
       element -> '$.reps_presentes_sin_turno' AS reps_presentes_sin_turno
FROM (
    SELECT dashboard_id, file_name, file_day, unnest(elements) AS element, generate_subscripts(elements, 1) AS position
    FROM snapshot_documents
)
