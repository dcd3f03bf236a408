-- uses: request_details
WITH details AS (SELECT *, detail_id::VARCHAR AS link FROM request_details)
FROM (
    SELECT roster_id, person_id, staff_requirement_detail_id,
           CASE WHEN person_id IS NULL THEN 'no_person'
                WHEN (from_date <= to_date) IS NOT TRUE THEN 'bad_range'
                WHEN NOT EXISTS (FROM details WHERE link = staff_requirement_detail_id) THEN 'unknown_detail'
                WHEN NOT EXISTS (FROM details WHERE link = staff_requirement_detail_id AND approved) THEN 'not_approved'
                WHEN NOT EXISTS (
                    FROM details d
                    WHERE link = staff_requirement_detail_id AND approved
                      AND d.from_date <= d.to_date AND d.from_date <= b.to_date AND b.from_date <= d.to_date
                ) THEN 'no_overlap' END AS reason
    FROM roster b
    WHERE deleted_at IS NULL OR deleted_at > TIMESTAMP '2026-04-01 12:00:00'
)
WHERE reason IS NOT NULL
