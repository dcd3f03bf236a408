-- Each delay's loss is measured on the days that are old enough to show it, and the losses are multiplied.
-- uses: first_arrivals
WITH cards AS (
    SELECT facility_id, greatest(ceil(epoch(arrival - deadline) / 86400), 0)::BIGINT AS delay,
           DATE '2026-03-31' - fecha AS age
    FROM first_arrivals
    WHERE delay <= age
), steps AS (
    SELECT facility_id, days, count(*) AS person_days,
           count(*) FILTER (delay < days AND days <= age) / count(*) FILTER (delay <= days AND days <= age) AS sooner
    FROM cards JOIN (SELECT DISTINCT facility_id, delay AS days FROM cards) USING (facility_id)
    GROUP BY ALL
), shares AS (
    SELECT *, round(coalesce((SELECT product(sooner) FROM steps later
                              WHERE later.facility_id = steps.facility_id AND later.days > steps.days), 1), 12) AS share
    FROM steps
)
SELECT facility_id, person_days, coalesce(min(share) FILTER (days = 0), 0) AS share_without_lookback,
       min(days) FILTER (share >= 0.99) AS lookback_days, min(share) FILTER (share >= 0.99) AS share_with_lookback
FROM shares
GROUP BY ALL
