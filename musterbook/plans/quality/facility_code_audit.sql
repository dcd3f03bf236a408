-- uses: flat_cards
WITH counted AS (
    SELECT code, (SELECT count(*) FROM flat_cards WHERE facility_id = code) AS card_rows,
           (SELECT count(*) FROM staff_requirement WHERE facility = code) AS request_rows,
           coalesce((SELECT new_code FROM facility_alias WHERE old_code = code), code) AS renamed_to
    FROM (SELECT facility_id AS code FROM flat_cards
          UNION SELECT facility FROM staff_requirement
          UNION SELECT facility_id FROM dashboard_facility)
    WHERE code IS NOT NULL
)
SELECT code AS facility_id, card_rows, request_rows, renamed_to,
       code IN (SELECT facility_id FROM dashboard_facility) AS listed,
       request_rows > 0 AND renamed_to IN (SELECT facility_id FROM dashboard_facility) AS active_listed
FROM counted
