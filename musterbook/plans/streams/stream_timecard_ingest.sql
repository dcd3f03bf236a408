-- uses: flat_cards
SELECT CASE WHEN applied_for IS NULL THEN 'no_day' WHEN employee_id IS NULL THEN 'no_employee'
            WHEN facility_id IS NULL THEN 'no_facility' ELSE 'landed' END AS destination,
       fecha, count(*) AS deliveries, count(DISTINCT timecard_id) AS cards, max(loaded_at) AS last_loaded_at
FROM (SELECT DISTINCT * EXCLUDE (punches) FROM flat_cards)
GROUP BY ALL
