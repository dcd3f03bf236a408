-- uses: attributable_cards
WITH days AS (SELECT employee_id, fecha, min(facility_id) AS facility_id FROM attributable_cards GROUP BY ALL)
SELECT earlier.facility_id AS from_facility, later.facility_id AS to_facility, count(*) AS moves,
       count(DISTINCT later.employee_id) AS employees, avg(later.fecha - earlier.fecha) AS mean_gap_days
FROM days later
ASOF JOIN days earlier ON earlier.employee_id = later.employee_id AND later.fecha > earlier.fecha
WHERE earlier.facility_id <> later.facility_id
GROUP BY ALL
