-- uses: flat_cards
WITH RECURSIVE renames AS (FROM facility_alias WHERE old_code <> new_code),
walk AS (
    SELECT old_code, old_code AS code, [old_code] AS visited FROM facility_alias
    UNION ALL
    SELECT walk.old_code, new_code, list_append(visited, new_code)
    FROM walk
    JOIN renames ON renames.old_code = code
    WHERE NOT list_contains(visited, new_code)
)
SELECT old_code, code AS final_code, (len(visited) - 1)::INTEGER AS hops, code IS NULL AS loops,
       (SELECT count(DISTINCT timecard_id) FROM flat_cards WHERE facility_id = old_code) AS cards
FROM facility_alias
LEFT JOIN (FROM walk WHERE code NOT IN (SELECT old_code FROM renames)) USING (old_code)
