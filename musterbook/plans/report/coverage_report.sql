-- uses: coverage_of_all_codes
SELECT *
FROM coverage_of_all_codes
WHERE facility_id IN (SELECT facility_id FROM dashboard_facility)
