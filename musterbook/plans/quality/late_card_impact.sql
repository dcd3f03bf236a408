-- uses: first_arrivals
SELECT fecha, facility_id, count(*) AS employees, count(*) FILTER (arrival <= deadline) AS on_time,
       count(*) FILTER (arrival > deadline AND arrival <= deadline + INTERVAL 168 HOUR) AS within_week,
       count(*) FILTER (arrival > deadline + INTERVAL 168 HOUR) AS later
FROM first_arrivals
GROUP BY ALL
