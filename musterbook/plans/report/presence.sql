-- uses: present_cards
SELECT fecha, facility_id, tipo_contratacion,
       count(DISTINCT employee_id) FILTER (presence_class = 'shift_provider')
           AS reps_presentes_con_turno_con_provider,
       count(DISTINCT employee_id) FILTER (presence_class = 'shift_no_provider')
           AS reps_presentes_con_turno_sin_provider,
       count(DISTINCT employee_id) FILTER (presence_class = 'no_shift') AS reps_presentes_sin_turno
FROM present_cards
WHERE facility_id IS NOT NULL
GROUP BY ALL
