-- uses: flat_cards
SELECT facility_id, date_trunc('week', fecha)::DATE AS week_start,
       count(DISTINCT (employee_id, fecha)) AS employee_days,
       count(DISTINCT (employee_id, fecha)) FILTER (absence_id IS NOT NULL) AS absent_days,
       count(DISTINCT employee_id) FILTER (absence_id IS NOT NULL) AS absent_employees,
       absent_days / employee_days AS absence_rate
FROM flat_cards
WHERE NOT is_deleted AND employee_id IS NOT NULL AND facility_id IS NOT NULL
  AND fecha BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
GROUP BY 1, 2
