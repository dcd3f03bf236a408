-- uses: roster_days, flat_cards
SELECT person_id, fecha, facility_id, count(DISTINCT detail_id) AS details
FROM roster_days r
WHERE workable AND NOT EXISTS (FROM flat_cards c WHERE employee_id = person_id AND c.fecha = r.fecha AND NOT is_deleted)
GROUP BY ALL
