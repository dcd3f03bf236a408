-- uses: attributable_cards
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY facility_id) AS workers
    FROM (SELECT DISTINCT facility_id, employee_id FROM attributable_cards)
)
SELECT a.facility_id AS facility_a, b.facility_id AS facility_b, a.workers AS workers_a, b.workers AS workers_b,
       count(*) / (a.workers + b.workers - count(*)) AS similarity
FROM members a
JOIN members b ON a.employee_id = b.employee_id AND a.facility_id < b.facility_id
GROUP BY 1, 2, 3, 4
HAVING similarity >= 0.5
