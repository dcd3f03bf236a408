-- uses: coverage_of_all_codes
SELECT c.* REPLACE (coalesce(new_code, c.facility_id) AS facility_id)
FROM coverage_of_all_codes c
LEFT JOIN facility_alias ON old_code = c.facility_id
WHERE c.facility_id IN (SELECT facility FROM staff_requirement)
  AND coalesce(new_code, c.facility_id) IN (SELECT facility_id FROM dashboard_facility)
