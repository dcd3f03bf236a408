-- The present cards that say both who and where.
-- uses: present_cards
SELECT *
FROM present_cards
WHERE employee_id IS NOT NULL AND facility_id IS NOT NULL
