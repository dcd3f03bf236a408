-- uses: card_assignments
SELECT DISTINCT timecard_id, employee_id, fecha, facility_id, tipo_contratacion, provider_id, presence_class
FROM card_assignments
WHERE deleted_at IS NULL OR deleted_at > TIMESTAMP '2026-04-01 12:00:00'
