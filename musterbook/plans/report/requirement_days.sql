-- uses: request_details, period_days
SELECT requirement_id, facility_id, detail_id, tipo_contratacion, schedule_id, request_quantity, fecha
FROM request_details
JOIN period_days ON fecha BETWEEN from_date AND to_date
WHERE approved
