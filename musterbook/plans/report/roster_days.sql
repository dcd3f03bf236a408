-- uses: booking_days
SELECT person_id, detail_id, fecha, facility_id, tipo_contratacion, bool_or(workable) AS workable
FROM booking_days
WHERE deleted_at IS NULL OR deleted_at > TIMESTAMP '2026-04-01 12:00:00'
GROUP BY ALL
