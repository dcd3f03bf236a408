-- uses: coverage_gaps
SELECT facility_id, fitted_days,
       CASE WHEN abs(COLUMNS('slope|intercept|r_squared')) <= 1e-9 THEN 0
            ELSE COLUMNS('slope|intercept|r_squared') END AS "\0"
FROM (
    SELECT facility_id, count(*) AS fitted_days, min(rostered) < max(rostered) AS varies,
           CASE WHEN varies THEN regr_slope(present, rostered) END AS slope,
           CASE WHEN varies THEN regr_intercept(present, rostered) END AS intercept,
           CASE WHEN varies AND min(present) < max(present) THEN regr_r2(present, rostered) END AS r_squared
    FROM coverage_gaps
    GROUP BY facility_id
)
