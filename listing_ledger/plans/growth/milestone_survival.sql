-- uses: reached_levels, app_facts
WITH durations AS (
    SELECT category, (coalesce(reached_on, visited_on) - released_on)::INTEGER AS days, reached_on
    FROM app_facts
    LEFT JOIN (SELECT app_name, min(reached_on) AS reached_on FROM reached_levels WHERE level >= 10000 GROUP BY ALL)
        USING (app_name)
    WHERE category IS NOT NULL AND days >= 0
), steps AS (
    SELECT category, days,
        (SELECT count(*) FROM durations other WHERE other.category = d.category AND other.days >= d.days) AS at_risk,
        count(*) AS reached
    FROM durations d
    WHERE reached_on IS NOT NULL
    GROUP BY category, days
)
SELECT *, product(1 - reached / at_risk) OVER (PARTITION BY category ORDER BY days) AS survival FROM steps
