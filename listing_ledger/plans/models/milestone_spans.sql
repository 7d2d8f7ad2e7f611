-- The rows and outcomes of forecast_next_milestone.
-- uses: install_growth
SELECT app_name, level, CASE WHEN span >= 0 THEN span END AS actual_days
FROM (SELECT *, lead(days) OVER (PARTITION BY app_name ORDER BY level) AS span FROM install_growth)
