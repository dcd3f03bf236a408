-- uses: request_details
FROM (
    SELECT requirement_id, facility_id, detail_index, detail_id,
           CASE WHEN facility_id IS NULL THEN 'no_facility'
                WHEN detail_id IS NULL THEN 'no_id'
                WHEN (from_date <= to_date) IS NOT TRUE THEN 'bad_range'
                WHEN (request_quantity >= 0) IS NOT TRUE THEN 'bad_quantity'
                WHEN (schedule_id IN (SELECT id FROM shift_schedule)) IS NOT TRUE THEN 'unknown_schedule'
                WHEN count(*) OVER (PARTITION BY detail_id) > 1 THEN 'repeated_id' END AS reason
    FROM request_details
    WHERE approved
)
WHERE reason IS NOT NULL
