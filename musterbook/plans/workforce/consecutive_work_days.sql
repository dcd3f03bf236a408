-- uses: present_cards
WITH days AS (SELECT DISTINCT employee_id, fecha FROM present_cards WHERE employee_id IS NOT NULL),
starts AS (SELECT employee_id, fecha AS first_day FROM days EXCEPT SELECT employee_id, fecha + 1 FROM days),
stretches AS (
    SELECT days.employee_id, first_day, count(*) AS length
    FROM days
    ASOF JOIN starts ON starts.employee_id = days.employee_id AND fecha >= first_day
    GROUP BY ALL
)
SELECT employee_id, sum(length)::BIGINT AS days_worked, count(*) AS runs, max(length) AS longest_run,
       first(first_day ORDER BY length DESC, first_day) AS longest_start,
       count(*) FILTER (length >= 7) AS runs_without_weekly_rest
FROM stretches
GROUP BY ALL
