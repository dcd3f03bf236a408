-- uses: roster_days, present_cards
SELECT r.facility_id, r.tipo_contratacion AS rostered_type, p.tipo_contratacion AS present_type,
       count(DISTINCT (person_id, r.fecha)) AS person_days, count(DISTINCT person_id) AS people,
       r.tipo_contratacion IS NOT DISTINCT FROM p.tipo_contratacion AS same_type
FROM roster_days r
JOIN present_cards p ON employee_id = person_id AND p.fecha = r.fecha AND p.facility_id = r.facility_id
GROUP BY ALL
