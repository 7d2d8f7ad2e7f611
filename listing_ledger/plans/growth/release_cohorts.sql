-- uses: app_facts
WITH apps AS (
    SELECT year(released_on)::INTEGER AS release_year, category, coalesce(installs, 0) AS level
    FROM app_facts
    WHERE released_on IS NOT NULL
)
SELECT grain, release_year, category, count(*) AS apps, sum(level)::BIGINT AS installs,
    count(*) FILTER (level >= 10000) AS apps_10k
FROM (
    SELECT 'year_category' AS grain, release_year, category, level FROM apps
    UNION ALL SELECT 'year', release_year, NULL, level FROM apps
    UNION ALL SELECT 'category', NULL, category, level FROM apps
    UNION ALL SELECT 'all', NULL, NULL, level FROM apps
)
GROUP BY ALL
