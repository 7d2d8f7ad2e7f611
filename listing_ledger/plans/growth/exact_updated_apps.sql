-- What approx_updated_apps estimates.
-- uses: version_days
SELECT period, count(DISTINCT app_name) AS apps
FROM (SELECT app_name, unnest([strftime(day, '%Y-%m'), strftime(day, '%Y'), 'all']) AS period FROM version_days)
GROUP BY period
