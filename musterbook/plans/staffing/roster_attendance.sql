-- uses: roster_days, present_cards, flat_cards
WITH due AS (SELECT person_id, fecha, facility_id, true AS is_due FROM roster_days WHERE workable),
came AS (
    SELECT employee_id AS person_id, fecha, facility_id, true AS has_come FROM present_cards
    WHERE employee_id IS NOT NULL
), excused AS (
    SELECT employee_id AS person_id, fecha, true AS is_excused FROM flat_cards
    WHERE absence_id IS NOT NULL AND NOT is_deleted
)
SELECT person_id, fecha,
       CASE WHEN count(is_due) = 0 THEN 'unplanned'
            WHEN bool_or(due.facility_id = came.facility_id) THEN 'attended'
            WHEN count(has_come) > 0 THEN 'elsewhere'
            WHEN count(is_excused) > 0 THEN 'excused'
            ELSE 'no_show' END AS outcome,
       min(due.facility_id) AS rostered_facility, min(came.facility_id) AS present_facility
FROM due
FULL JOIN came USING (person_id, fecha)
LEFT JOIN excused USING (person_id, fecha)
GROUP BY 1, 2
