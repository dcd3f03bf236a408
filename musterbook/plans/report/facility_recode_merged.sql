-- uses: requested_headcount, roster_days, present_cards
WITH facts AS (FROM requested_headcount UNION ALL BY NAME FROM roster_days UNION ALL BY NAME FROM present_cards)
SELECT fecha, coalesce(new_code, facts.facility_id) AS facility_id, tipo_contratacion,
       coalesce(sum(quantidade_hc_solicitado_workable), 0)::DOUBLE AS quantidade_hc_solicitado_workable,
       coalesce(sum(quantidade_hc_solicitado_total), 0)::DOUBLE AS quantidade_hc_solicitado_total,
       (count(DISTINCT person_id) FILTER (workable))::DOUBLE AS quantidade_hc_rosterizado_workable,
       count(DISTINCT person_id)::DOUBLE AS quantidade_hc_rosterizado_total,
       (count(DISTINCT employee_id) FILTER (presence_class = 'shift_provider'))::DOUBLE
           AS reps_presentes_con_turno_con_provider,
       (count(DISTINCT employee_id) FILTER (presence_class = 'shift_no_provider'))::DOUBLE
           AS reps_presentes_con_turno_sin_provider,
       (count(DISTINCT employee_id) FILTER (presence_class = 'no_shift'))::DOUBLE AS reps_presentes_sin_turno
FROM facts
LEFT JOIN facility_alias ON old_code = facts.facility_id
WHERE coalesce(new_code, facts.facility_id) IN (SELECT facility_id FROM dashboard_facility)
GROUP BY ALL
