-- uses: present_cards, period_days
WITH cards AS (
    SELECT *, date_trunc('week', fecha)::DATE AS week, min(fecha) OVER (PARTITION BY employee_id) AS debut
    FROM present_cards
    WHERE employee_id IS NOT NULL
), members AS (
    SELECT employee_id, week AS cohort_week, min(tipo_contratacion) AS tipo_contratacion
    FROM cards
    WHERE fecha = debut
    GROUP BY ALL
)
SELECT cohort_week, tipo_contratacion, ((week - cohort_week) // 7)::INTEGER AS weeks_since, count(*) AS cohort_size,
       count(came) AS active, active / cohort_size AS retention
FROM members
JOIN (SELECT DISTINCT date_trunc('week', fecha)::DATE AS week FROM period_days) ON week >= cohort_week
LEFT JOIN (SELECT DISTINCT employee_id, week, true AS came FROM cards) USING (employee_id, week)
GROUP BY 1, 2, 3
