-- uses: presence
SELECT *
FROM presence
WHERE facility_id IN (SELECT facility FROM staff_requirement)
