-- The report from the cards loaded by cards_at, with soft deletes judged at judged_at, for the earlier runs.
-- uses: requested_headcount, booking_days, card_assignments
WITH views AS (
    SELECT cards_at::TIMESTAMP AS cards_at, judged_at::TIMESTAMP AS judged_at
    FROM (VALUES ('2026-03-25 12:00:00', '2026-04-01 12:00:00'), ('2026-03-26 12:00:00', '2026-03-26 12:00:00'),
                 ('2026-03-27 12:00:00', '2026-03-27 12:00:00'), ('2026-03-30 12:00:00', '2026-03-30 12:00:00'),
                 ('2026-03-31 12:00:00', '2026-03-31 12:00:00'), ('2026-04-01 12:00:00', '2026-04-01 12:00:00')
    ) AS times(cards_at, judged_at)
), facts AS (
    FROM requested_headcount UNION ALL BY NAME FROM booking_days UNION ALL BY NAME FROM card_assignments
)
SELECT fecha, facility_id, tipo_contratacion,
       coalesce(sum(quantidade_hc_solicitado_workable), 0)::DOUBLE AS quantidade_hc_solicitado_workable,
       coalesce(sum(quantidade_hc_solicitado_total), 0)::DOUBLE AS quantidade_hc_solicitado_total,
       (count(DISTINCT person_id) FILTER (workable))::DOUBLE AS quantidade_hc_rosterizado_workable,
       count(DISTINCT person_id)::DOUBLE AS quantidade_hc_rosterizado_total,
       (count(DISTINCT employee_id) FILTER (presence_class = 'shift_provider'))::DOUBLE
           AS reps_presentes_con_turno_con_provider,
       (count(DISTINCT employee_id) FILTER (presence_class = 'shift_no_provider'))::DOUBLE
           AS reps_presentes_con_turno_sin_provider,
       (count(DISTINCT employee_id) FILTER (presence_class = 'no_shift'))::DOUBLE AS reps_presentes_sin_turno,
       cards_at::DATE AS run_day
FROM facts, views
WHERE fecha < cards_at::DATE
  AND (loaded_at IS NULL OR loaded_at <= cards_at) AND (deleted_at IS NULL OR deleted_at > judged_at)
  AND facility_id IN (SELECT facility_id FROM dashboard_facility)
GROUP BY ALL
