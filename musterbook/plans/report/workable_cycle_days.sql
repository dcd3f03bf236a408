-- Every workable shift of every schedule row that isn't deleted.
SELECT id AS schedule_id, start_date, nullif(cycle_days, 0) AS cycle_days, shift.cycle_day
FROM (
    SELECT id, start_date, schedule.cycle_days, unnest(schedule.schedule_shifts) AS shift
    FROM shift_schedule
    WHERE is_deleted IS NOT TRUE
)
WHERE shift.workable
