-- uses: roster_days
SELECT fecha, facility_id, tipo_contratacion,
       count(DISTINCT person_id) FILTER (workable) AS quantidade_hc_rosterizado_workable,
       count(DISTINCT person_id) AS quantidade_hc_rosterizado_total
FROM roster_days
GROUP BY ALL
