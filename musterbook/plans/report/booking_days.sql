-- Every booking with a person, deleted or not, on each day that it shares with an approved detail it names.
-- uses: requirement_days, schedule_calendar
SELECT b.person_id, d.detail_id, d.fecha, d.facility_id, d.tipo_contratacion, b.created_at, b.deleted_at,
       coalesce(c.workable_shifts, 0) > 0 AS workable
FROM roster b
JOIN requirement_days d
  ON b.staff_requirement_detail_id = d.detail_id::VARCHAR AND d.fecha BETWEEN b.from_date AND b.to_date
LEFT JOIN schedule_calendar c ON c.schedule_id = d.schedule_id AND c.fecha = d.fecha
WHERE b.person_id IS NOT NULL
