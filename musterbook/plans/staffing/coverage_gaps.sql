-- uses: coverage_report
SELECT *, greatest(requested - present, 0) AS shortfall,
       CASE WHEN requested > 0 THEN rostered / requested END AS fill_rate,
       CASE WHEN rostered > 0 THEN present / rostered END AS attendance_rate,
       CASE WHEN requested > 0 THEN present / requested END AS coverage_rate
FROM (
    SELECT fecha, facility_id, sum(quantidade_hc_solicitado_workable)::BIGINT AS requested,
           sum(quantidade_hc_rosterizado_workable)::BIGINT AS rostered,
           sum(reps_presentes_con_turno_con_provider + reps_presentes_con_turno_sin_provider
               + reps_presentes_sin_turno)::BIGINT AS present
    FROM coverage_report
    GROUP BY ALL
)
