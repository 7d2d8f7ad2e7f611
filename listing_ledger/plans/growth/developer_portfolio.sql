-- uses: app_facts
SELECT developer, count(*) AS apps, count(DISTINCT category) AS categories, sum(level)::BIGINT AS installs,
    first(app_name ORDER BY level DESC, app_name) AS top_app,
    min(released_on) AS first_release, max(released_on) AS last_release
FROM (SELECT *, coalesce(installs, 0) AS level FROM app_facts WHERE developer IS NOT NULL)
GROUP BY ALL
