-- uses: coverage_gaps
WITH days AS (SELECT *, isodow(fecha) AS weekday FROM coverage_gaps),
norms AS (
    SELECT facility_id, weekday, median(present::DOUBLE) AS usual, mad(present::DOUBLE) AS spread
    FROM days
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT facility_id, fecha, present, usual, spread, (present - usual) / greatest(spread, 1) AS score
FROM days
JOIN norms USING (facility_id, weekday)
WHERE abs(score) > 3
