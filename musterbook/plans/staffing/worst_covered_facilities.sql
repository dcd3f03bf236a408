-- uses: coverage_gaps
SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY shortfall DESC, facility_id))::INTEGER AS place,
       facility_id, requested, shortfall, shortfall / sum(shortfall) OVER (PARTITION BY week_start) AS shortfall_share
FROM (
    SELECT date_trunc('week', fecha)::DATE AS week_start, facility_id, sum(requested)::BIGINT AS requested,
           sum(shortfall)::BIGINT AS shortfall
    FROM coverage_gaps
    GROUP BY ALL
)
WHERE shortfall > 0
QUALIFY place <= 10
