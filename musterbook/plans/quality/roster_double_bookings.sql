-- uses: roster_days
SELECT person_id, a.detail_id AS detail_a, b.detail_id AS detail_b, min(fecha) AS first_day, max(fecha) AS last_day,
       count(DISTINCT fecha) AS overlap_days, count(DISTINCT fecha) FILTER (a.workable AND b.workable) AS workable_days
FROM roster_days a
JOIN roster_days b USING (person_id, fecha)
WHERE a.detail_id < b.detail_id
GROUP BY ALL
