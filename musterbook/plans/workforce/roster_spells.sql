-- A spell starts where a booking does and none of the person's bookings covers the day before.
WITH ranges AS (
    FROM roster
    WHERE person_id IS NOT NULL AND from_date <= to_date
      AND (deleted_at IS NULL OR deleted_at > TIMESTAMP '2026-04-01 12:00:00')
), starts AS (
    SELECT DISTINCT person_id, from_date AS spell_start
    FROM ranges r
    WHERE NOT EXISTS (
        FROM ranges o WHERE o.person_id = r.person_id AND r.from_date - 1 BETWEEN o.from_date AND o.to_date
    )
)
SELECT ranges.person_id, spell_start, max(to_date) AS spell_end, (spell_end - spell_start + 1)::INTEGER AS spell_days,
       count(DISTINCT roster_id) AS bookings
FROM ranges
ASOF JOIN starts ON starts.person_id = ranges.person_id AND from_date >= spell_start
GROUP BY 1, 2
