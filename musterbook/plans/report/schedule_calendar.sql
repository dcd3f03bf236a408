-- uses: period_days, workable_cycle_days
SELECT ids.id AS schedule_id, fecha,
       (SELECT count(*) FROM workable_cycle_days w
        WHERE w.schedule_id = ids.id AND w.cycle_day = 1 + (fecha - w.start_date) % w.cycle_days) AS workable_shifts
FROM (SELECT DISTINCT id FROM shift_schedule) ids, period_days
