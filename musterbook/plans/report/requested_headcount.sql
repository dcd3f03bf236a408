-- uses: requirement_days, schedule_calendar
SELECT fecha, facility_id, tipo_contratacion,
       coalesce(sum(request_quantity * workable_shifts), 0)::BIGINT AS quantidade_hc_solicitado_workable,
       coalesce(sum(request_quantity), 0)::BIGINT AS quantidade_hc_solicitado_total
FROM requirement_days
LEFT JOIN schedule_calendar USING (schedule_id, fecha)
GROUP BY ALL
