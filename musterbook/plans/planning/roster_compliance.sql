-- uses: request_details, workable_cycle_days, present_cards
WITH due AS (
    SELECT person_id, fecha, min(coalesce(max_days_per_week, 5)) AS max_days_per_week,
           min(coalesce(max_consecutive_days, 6)) AS max_consecutive_days
    FROM (SELECT DATE '2026-04-01' + range::INTEGER AS fecha FROM range(28)) days
    JOIN request_details d ON approved AND fecha BETWEEN d.from_date AND d.to_date
    JOIN roster b ON b.staff_requirement_detail_id = d.detail_id::VARCHAR AND fecha BETWEEN b.from_date AND b.to_date
    JOIN workable_cycle_days w
      ON w.schedule_id = d.schedule_id AND w.cycle_day = 1 + (fecha - w.start_date) % w.cycle_days
    LEFT JOIN work_time_limit ON contract_type = tipo_contratacion
    WHERE person_id IS NOT NULL AND (deleted_at IS NULL OR deleted_at > TIMESTAMP '2026-04-01 12:00:00')
    GROUP BY ALL
), workdays AS (
    SELECT *, fecha - (row_number() OVER (PARTITION BY person_id ORDER BY fecha))::INTEGER AS run
    FROM (SELECT person_id, fecha FROM due UNION SELECT employee_id, fecha FROM present_cards)
), counted AS (
    SELECT person_id, fecha,
           (count(*) OVER (PARTITION BY person_id, date_trunc('week', fecha) ORDER BY fecha))::INTEGER AS week_days,
           (count(*) OVER (PARTITION BY person_id, run ORDER BY fecha))::INTEGER AS run_days
    FROM workdays
), judged AS (
    SELECT person_id, fecha,
           EXISTS (FROM planned_leave l WHERE l.person_id = due.person_id AND status = 'GRANTED'
                                          AND due.fecha BETWEEN from_date AND to_date) AS on_leave,
           week_days, max_days_per_week, run_days, max_consecutive_days
    FROM due JOIN counted USING (person_id, fecha)
)
FROM judged WHERE on_leave OR week_days > max_days_per_week OR run_days > max_consecutive_days
