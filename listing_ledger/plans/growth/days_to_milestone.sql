-- uses: reached_levels, app_facts
SELECT category, level, count(*) AS apps,
    quantile_cont(reached_on - released_on, 0.5) AS median_days,
    quantile_cont(reached_on - released_on, 0.9) AS p90_days
FROM reached_levels JOIN app_facts USING (app_name)
WHERE reached_on >= released_on
GROUP BY ALL
