-- uses: daily_ratings, app_facts
SELECT app_name, category, rating, rank() OVER (PARTITION BY category ORDER BY rating DESC) AS place,
    (rank() OVER (PARTITION BY category ORDER BY rating) - 1) / count(*) OVER (PARTITION BY category) AS share_below
FROM (SELECT app_name, arg_max(rating, day) AS rating FROM daily_ratings GROUP BY ALL) JOIN app_facts USING (app_name)
WHERE category IS NOT NULL
