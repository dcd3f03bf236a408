-- uses: booking_days
SELECT fecha, facility_id, lead_days,
       count(DISTINCT person_id) FILTER (
           (created_at IS NULL OR created_at <= (fecha - lead_days)::TIMESTAMP)
           AND (deleted_at IS NULL OR deleted_at > (fecha - lead_days)::TIMESTAMP)
       ) AS rostered
FROM booking_days, (VALUES (14), (7), (0)) AS leads(lead_days)
WHERE facility_id IS NOT NULL
GROUP BY ALL
