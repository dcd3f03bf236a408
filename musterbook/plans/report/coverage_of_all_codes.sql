-- The seven metrics before any facility list applies.
-- uses: requested_headcount, rostered_headcount, presence
SELECT fecha, facility_id, tipo_contratacion, coalesce(max(COLUMNS('^(quantidade|reps)_.*')), 0)::DOUBLE AS "\0"
FROM (FROM requested_headcount UNION ALL BY NAME FROM rostered_headcount UNION ALL BY NAME FROM presence)
GROUP BY ALL
