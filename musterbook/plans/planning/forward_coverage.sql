-- uses: request_details, workable_cycle_days
WITH days AS (
    SELECT detail_id, facility_id, tipo_contratacion, request_quantity, fecha,
           (SELECT count(*) FROM workable_cycle_days w
            WHERE w.schedule_id = d.schedule_id AND w.cycle_day = 1 + (fecha - w.start_date) % w.cycle_days) AS shifts
    FROM request_details d
    JOIN (SELECT DATE '2026-04-01' + ahead::INTEGER AS fecha FROM range(28) AS steps(ahead))
      ON fecha BETWEEN from_date AND to_date
    WHERE approved AND facility_id IN (SELECT facility_id FROM dashboard_facility)
), booked AS (
    SELECT fecha, facility_id, tipo_contratacion, person_id
    FROM days
    JOIN roster ON staff_requirement_detail_id = detail_id::VARCHAR AND fecha BETWEEN from_date AND to_date
    WHERE shifts > 0 AND (deleted_at IS NULL OR deleted_at > TIMESTAMP '2026-04-01 12:00:00')
)
SELECT fecha, facility_id, tipo_contratacion, coalesce(sum(request_quantity * shifts), 0)::BIGINT AS requested,
       count(DISTINCT person_id) AS rostered, greatest(requested - rostered, 0) AS open_slots
FROM (FROM days UNION ALL BY NAME FROM booked)
GROUP BY 1, 2, 3
