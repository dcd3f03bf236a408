-- Every timecard row with its day, facility and nested ids.
SELECT timecard_id, employee_id, applied_for, applied_for::DATE AS fecha,
       coalesce(expected_work_day.facility_id, punches[1].facility_id) AS facility_id,
       absence.id AS absence_id, assignment.id AS assignment_id, is_deleted IS TRUE AS is_deleted, loaded_at, punches
FROM timecard
