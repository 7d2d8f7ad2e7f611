-- uses: install_growth, app_facts
SELECT category, row_number() OVER (PARTITION BY category ORDER BY installs_per_day DESC, app_name)::INTEGER AS place,
    app_name, level, installs_per_day
FROM install_growth JOIN app_facts USING (app_name)
WHERE level = installs AND category IS NOT NULL AND installs_per_day IS NOT NULL
QUALIFY place <= 10
