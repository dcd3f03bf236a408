-- uses: coverage_report
SELECT grouping(week_start, facility_id, tipo_contratacion)::INTEGER AS summed_over,
       week_start, facility_id, tipo_contratacion, sum(COLUMNS('^(quantidade|reps)_.*')) AS "\0"
FROM (SELECT *, date_trunc('week', fecha)::DATE AS week_start FROM coverage_report)
GROUP BY CUBE (week_start, facility_id, tipo_contratacion)
HAVING count(*) > 0
