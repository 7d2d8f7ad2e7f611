-- uses: version_days, app_facts
WITH updates AS (
    SELECT developer, app_name, day, day - lag(day) OVER (PARTITION BY developer ORDER BY day) > 7 AS after_pause
    FROM version_days JOIN app_facts USING (app_name)
    WHERE developer IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY developer ORDER BY day) AS wave FROM updates
)
SELECT developer, min(day) AS first_day, max(day) AS last_day, count(*) AS updates, count(DISTINCT app_name) AS apps
FROM numbered
GROUP BY developer, wave
HAVING apps >= 2
