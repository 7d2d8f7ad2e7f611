-- The rows and outcomes of predict_abandonment.
-- uses: version_days, app_facts
SELECT app_name, NOT bool_or(year(day) = 2023) AS abandoned
FROM version_days JOIN app_facts USING (app_name)
WHERE year(visited_on) >= 2024
GROUP BY app_name
HAVING year(min(day)) < 2023
