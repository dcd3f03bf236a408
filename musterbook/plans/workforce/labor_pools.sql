-- uses: attributable_cards
WITH RECURSIVE members AS (SELECT DISTINCT facility_id, employee_id FROM attributable_cards),
links AS (
    SELECT DISTINCT a.facility_id AS here, b.facility_id AS there FROM members a JOIN members b USING (employee_id)
), reachable AS (
    FROM links
    UNION
    SELECT reachable.here, links.there FROM reachable JOIN links ON links.here = reachable.there
), labels AS (
    SELECT here AS facility_id, min(there) AS pool_id FROM reachable GROUP BY ALL
), pools AS (
    SELECT pool_id, count(DISTINCT facility_id) AS pool_facilities, count(DISTINCT employee_id) AS pool_employees
    FROM labels
    JOIN members USING (facility_id)
    GROUP BY ALL
)
SELECT facility_id, pool_id, pool_facilities, pool_employees
FROM labels
JOIN pools USING (pool_id)
