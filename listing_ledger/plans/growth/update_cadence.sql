-- uses: version_days, app_facts
SELECT app_name, count(*) AS version_days, min(day) AS first_day, max(day) AS last_day,
    avg(gap) AS mean_gap, median(gap) AS median_gap, max(gap)::INTEGER AS max_gap,
    (max(visited_on) - max(day))::INTEGER AS idle_days
FROM (SELECT *, day - lag(day) OVER (PARTITION BY app_name ORDER BY day) AS gap FROM version_days)
JOIN app_facts USING (app_name)
GROUP BY ALL
