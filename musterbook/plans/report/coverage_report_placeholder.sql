-- Each measure offers a list of values per day, facility and placeholder type; a key takes every combination.
-- uses: coverage_report, requirement_days, schedule_calendar, presence
WITH marked AS (
    SELECT r.*, coalesce(r.tipo_contratacion, 'N/A') AS joined_type,
           (SELECT max(coalesce(workable_shifts, 0))
            FROM requirement_days d LEFT JOIN schedule_calendar USING (schedule_id, fecha)
            WHERE d.fecha = r.fecha AND d.facility_id = r.facility_id
              AND d.tipo_contratacion IS NOT DISTINCT FROM r.tipo_contratacion) AS most_shifts,
           EXISTS (FROM presence p
                   WHERE p.fecha = r.fecha AND p.facility_id = r.facility_id
                     AND p.tipo_contratacion IS NOT DISTINCT FROM r.tipo_contratacion) AS has_cards
    FROM coverage_report r
), offers AS (
    SELECT fecha, facility_id, list(tipo_contratacion) AS types,
           coalesce(list(quantidade_hc_solicitado_workable) FILTER (most_shifts > 0), [0]) AS asked_workable,
           coalesce(list(quantidade_hc_solicitado_total) FILTER (most_shifts >= 0), [0]) AS asked,
           coalesce(list(quantidade_hc_rosterizado_workable) FILTER (quantidade_hc_rosterizado_workable > 0), [0])
               AS booked_workable,
           coalesce(list(quantidade_hc_rosterizado_total) FILTER (quantidade_hc_rosterizado_total > 0), [0]) AS booked,
           coalesce(list(list_value(*COLUMNS('^reps_'))) FILTER (has_cards), [[0, 0, 0]]) AS came
    FROM marked
    GROUP BY fecha, facility_id, joined_type
)
SELECT fecha, facility_id, tipo_contratacion, COLUMNS('^quantidade_'),
       classes[1] AS reps_presentes_con_turno_con_provider, classes[2] AS reps_presentes_con_turno_sin_provider,
       classes[3] AS reps_presentes_sin_turno
FROM offers, unnest(types) AS t(tipo_contratacion),
     unnest(asked_workable) AS a(quantidade_hc_solicitado_workable), unnest(asked) AS b(quantidade_hc_solicitado_total),
     unnest(booked_workable) AS c(quantidade_hc_rosterizado_workable),
     unnest(booked) AS d(quantidade_hc_rosterizado_total), unnest(came) AS e(classes)
