-- uses: version_days, daily_ratings
SELECT u.app_name, u.day,
    count(*) FILTER (r.day < u.day) AS points_before, count(*) FILTER (r.day >= u.day) AS points_after,
    avg(rating ORDER BY r.day) FILTER (r.day < u.day) AS mean_before,
    avg(rating ORDER BY r.day) FILTER (r.day >= u.day) AS mean_after,
    round(mean_after - mean_before, 6) + 0.0 AS change
FROM version_days u JOIN daily_ratings r ON r.app_name = u.app_name AND r.day - u.day BETWEEN -30 AND 29
GROUP BY u.app_name, u.day
HAVING points_before > 0 AND points_after > 0
