-- uses: dated_figures
WITH files AS (
    SELECT dashboard_id, file_day, min(fecha) AS first_day, max(fecha) AS last_day FROM dated_figures GROUP BY ALL
), pairs AS (
    SELECT l.dashboard_id, l.file_day, e.file_day AS previous_day,
           greatest(l.first_day, e.first_day) AS first_day, least(l.last_day, e.last_day) AS last_day
    FROM files l
    ASOF JOIN files e ON l.dashboard_id = e.dashboard_id AND l.file_day > e.file_day
), sides AS (
    SELECT p.dashboard_id, p.file_day, previous_day, fecha, facility_id, tipo_contratacion,
           any_value(figure) FILTER (f.file_day = p.file_day) AS later,
           any_value(figure) FILTER (f.file_day = previous_day) AS earlier
    FROM pairs p
    JOIN dated_figures f ON f.dashboard_id = p.dashboard_id AND f.file_day IN (p.file_day, previous_day)
    WHERE fecha BETWEEN first_day AND last_day
    GROUP BY ALL
), changes AS (
    SELECT *, [coalesce(later[i], 0) - coalesce(earlier[i], 0) FOR i IN range(1, 8)] AS change
    FROM sides
    WHERE later IS DISTINCT FROM earlier
)
SELECT * EXCLUDE (later, earlier, change),
       CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       change[1] AS quantidade_hc_solicitado_workable, change[2] AS quantidade_hc_solicitado_total,
       change[3] AS quantidade_hc_rosterizado_workable, change[4] AS quantidade_hc_rosterizado_total,
       change[5] AS reps_presentes_con_turno_con_provider, change[6] AS reps_presentes_con_turno_sin_provider,
       change[7] AS reps_presentes_sin_turno
FROM changes
