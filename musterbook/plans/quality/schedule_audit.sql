-- uses: requirement_days, schedule_calendar
SELECT schedule_id, count(*) AS detail_days, coalesce(sum(request_quantity), 0)::BIGINT AS requested_days,
       coalesce(sum(request_quantity) FILTER (coalesce(workable_shifts, 0) = 0), 0)::BIGINT AS unworkable_days,
       coalesce(sum(request_quantity * (workable_shifts - 1)) FILTER (workable_shifts > 1), 0)::BIGINT AS doubled_days,
       CASE WHEN count(workable_shifts) = 0 THEN 'unknown'
            WHEN schedule_id NOT IN (SELECT id FROM shift_schedule WHERE is_deleted IS NOT TRUE) THEN 'deleted'
            WHEN max(workable_shifts) = 0 THEN 'never_workable'
            WHEN max(workable_shifts) > 1 THEN 'doubled'
            ELSE 'ok' END AS verdict
FROM requirement_days
LEFT JOIN schedule_calendar USING (schedule_id, fecha)
GROUP BY schedule_id
