SELECT expected_facility, punch.facility_id AS punched_facility, count(DISTINCT timecard_id) AS cards,
       count(DISTINCT employee_id) AS employees, count(DISTINCT timecard_id) FILTER (position = 1) AS first_punch_cards
FROM (
    SELECT timecard_id, employee_id, expected_work_day.facility_id AS expected_facility, unnest(punches) AS punch,
           generate_subscripts(punches, 1) AS position
    FROM timecard
    WHERE is_deleted IS NOT TRUE AND absence.id IS NULL
)
WHERE punch.facility_id <> expected_facility
GROUP BY ALL
