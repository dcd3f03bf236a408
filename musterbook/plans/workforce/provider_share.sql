-- uses: attributable_cards
SELECT *, person_days / sum(person_days) OVER (PARTITION BY month_start, facility_id) AS provider_share,
       (rank() OVER (PARTITION BY month_start, facility_id ORDER BY person_days DESC))::INTEGER AS place
FROM (
    SELECT date_trunc('month', fecha)::DATE AS month_start, facility_id, provider_id,
           count(DISTINCT employee_id) AS employees, count(DISTINCT (employee_id, fecha)) AS person_days
    FROM attributable_cards
    WHERE provider_id IS NOT NULL
    GROUP BY ALL
)
