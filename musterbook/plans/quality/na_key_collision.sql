-- uses: requested_headcount, presence
SELECT fecha, facility_id, r.tipo_contratacion AS requested_type, p.tipo_contratacion AS present_type,
       quantidade_hc_solicitado_total AS requested,
       reps_presentes_con_turno_con_provider + reps_presentes_con_turno_sin_provider + reps_presentes_sin_turno
           AS present,
       requested_type IS DISTINCT FROM present_type AS crossed
FROM requested_headcount r
JOIN presence p USING (fecha, facility_id)
WHERE coalesce(r.tipo_contratacion, 'N/A') = 'N/A' AND coalesce(p.tipo_contratacion, 'N/A') = 'N/A'
