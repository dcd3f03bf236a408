-- Every element of every request's list of details.
SELECT requirement_id, facility AS facility_id, CAST(position - 1 AS INTEGER) AS detail_index, detail.id AS detail_id,
       detail.relationship_type AS tipo_contratacion, detail.schedule_id, detail.request_quantity,
       detail.from_date, detail.to_date,
       coalesce(detail.status IN ('FINALIZED', 'APPROVED', 'CONFIRMED'), false) AS approved
FROM (
    SELECT requirement_id, facility, unnest(staff_requirement_details) AS detail,
           generate_subscripts(staff_requirement_details, 1) AS position
    FROM staff_requirement
)
