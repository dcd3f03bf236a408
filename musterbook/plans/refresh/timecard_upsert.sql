-- uses: flat_cards
SELECT timecard_id, employee_id, applied_for, facility_id, absence_id, assignment_id, loaded_at
FROM flat_cards
QUALIFY NOT is_deleted AND 1 = row_number() OVER (
    PARTITION BY timecard_id
    ORDER BY loaded_at DESC, is_deleted DESC, absence_id DESC NULLS LAST, assignment_id DESC NULLS LAST,
             employee_id DESC NULLS LAST, applied_for DESC NULLS LAST, facility_id DESC NULLS LAST
)
