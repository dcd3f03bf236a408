-- uses: requirement_days, schedule_calendar, roster_days
WITH demanded AS (
    SELECT detail_id, fecha, coalesce(sum(request_quantity * workable_shifts), 0) AS demand
    FROM requirement_days
    LEFT JOIN schedule_calendar USING (schedule_id, fecha)
    WHERE detail_id IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT detail_id, fecha, demand, count(DISTINCT person_id) FILTER (workable) AS supply
    FROM demanded
    LEFT JOIN roster_days USING (detail_id, fecha)
    GROUP BY ALL
)
SELECT detail_id, sum(demand)::BIGINT AS requested_days, sum(supply)::BIGINT AS rostered_days,
       sum(greatest(demand - supply, 0))::BIGINT AS open_days,
       sum(greatest(supply - demand, 0))::BIGINT AS surplus_days,
       min(fecha) FILTER (demand > supply) AS first_open_day
FROM days
GROUP BY ALL
