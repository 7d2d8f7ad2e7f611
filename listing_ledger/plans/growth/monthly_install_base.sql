-- uses: typed_entries, reached_levels, app_facts
WITH held AS (
    SELECT app_name, level, unnest(generate_series(
        date_trunc('month', reached_on), (SELECT max(day) FROM typed_entries WHERE level IS NOT NULL), INTERVAL 1 MONTH
    ))::DATE AS month
    FROM reached_levels
), totals AS (
    SELECT category, month, count(*) AS apps, sum(highest)::BIGINT AS installs
    FROM (SELECT app_name, month, max(level) AS highest FROM held GROUP BY ALL) JOIN app_facts USING (app_name)
    GROUP BY ALL
)
SELECT *, installs - lag(installs, 1, 0) OVER (PARTITION BY category ORDER BY month) AS gained FROM totals
