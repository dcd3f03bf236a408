-- uses: attributable_cards, period_days
SELECT g.facility_id, g.fecha, count(DISTINCT employee_id) FILTER (c.fecha = g.fecha) AS active_1d,
       count(DISTINCT employee_id) FILTER (c.fecha > g.fecha - 7) AS active_7d,
       count(DISTINCT employee_id) AS active_28d
FROM (FROM (SELECT DISTINCT facility_id FROM attributable_cards), period_days) g
LEFT JOIN attributable_cards c ON c.facility_id = g.facility_id AND c.fecha BETWEEN g.fecha - 27 AND g.fecha
GROUP BY ALL
