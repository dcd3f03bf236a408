-- uses: snapshot_rows, dashboard_rows
WITH sums AS (
    SELECT side, dashboard_id, fecha, facility_id, tipo_contratacion, sum(COLUMNS('^(quantidade|reps)_.*')) AS "\0"
    FROM (SELECT *, 'published' AS side FROM snapshot_rows WHERE file_name = 'data.json'
          UNION ALL BY NAME
          SELECT *, 'fresh' AS side FROM dashboard_rows)
    WHERE fecha BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
    GROUP BY ALL
), keys AS (
    SELECT dashboard_id, fecha, any_value(figure) FILTER (side = 'published') AS published,
           any_value(figure) FILTER (side = 'fresh') AS fresh
    FROM (SELECT *, list_value(*COLUMNS('^(quantidade|reps)_.*')) AS figure FROM sums)
    GROUP BY dashboard_id, fecha, facility_id, tipo_contratacion
)
SELECT dashboard_id, fecha,
       count(*) FILTER (fresh IS NULL) AS only_published, count(*) FILTER (published IS NULL) AS only_fresh,
       count(*) FILTER (fresh = published) AS equal_keys, count(*) FILTER (fresh <> published) AS changed_keys,
       coalesce(sum(list_sum(fresh[5:7])), 0) - sum(list_sum(published[5:7])) AS present_drift
FROM keys
GROUP BY ALL
HAVING count(published) > 0
