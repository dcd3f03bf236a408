-- uses: coverage_gaps, roster_days, present_cards, flat_cards
WITH due AS (SELECT DISTINCT fecha, facility_id, person_id, true AS is_due FROM roster_days WHERE workable),
came AS (
    SELECT DISTINCT fecha, facility_id, employee_id AS person_id, true AS has_come
    FROM present_cards WHERE employee_id IS NOT NULL
), people AS (
    SELECT fecha, facility_id, is_due, has_come,
           CASE WHEN is_due IS NULL THEN 'unplanned'
                WHEN has_come THEN 'attended'
                WHEN EXISTS (FROM came c WHERE c.person_id = p.person_id AND c.fecha = p.fecha) THEN 'elsewhere'
                WHEN EXISTS (FROM flat_cards c WHERE c.employee_id = p.person_id AND c.fecha = p.fecha
                                                 AND absence_id IS NOT NULL AND NOT is_deleted) THEN 'excused'
                ELSE 'no_show' END AS cause
    FROM (FROM due FULL JOIN came USING (fecha, facility_id, person_id)) p
)
SELECT fecha, facility_id, requested, requested - count(is_due) AS unbooked,
       count(*) FILTER (cause = 'elsewhere') AS elsewhere, count(*) FILTER (cause = 'excused') AS excused,
       count(*) FILTER (cause = 'no_show') AS no_show, count(*) FILTER (cause = 'unplanned') AS unplanned,
       present - count(has_come) AS overcounted, present
FROM coverage_gaps LEFT JOIN people USING (fecha, facility_id)
GROUP BY fecha, facility_id, requested, present
