-- uses: attributable_cards
SELECT employee_id, fecha, count(DISTINCT (facility_id, tipo_contratacion, presence_class)) AS cells,
       count(DISTINCT facility_id) AS facilities, count(DISTINCT [tipo_contratacion]) AS contract_types,
       count(DISTINCT presence_class) AS classes, count(DISTINCT timecard_id) AS cards
FROM attributable_cards
GROUP BY ALL
HAVING cells >= 2
