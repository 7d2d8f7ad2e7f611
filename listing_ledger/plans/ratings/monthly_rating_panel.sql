-- uses: daily_ratings
WITH months AS (
    SELECT app_name, unnest(generate_series(date_trunc('month', min(day)), max(day), INTERVAL 1 MONTH))::DATE AS month
    FROM daily_ratings
    GROUP BY app_name
)
SELECT app_name, month, count(*) FILTER (day >= month) AS points, avg(rating) FILTER (day >= month) AS mean_rating,
    arg_max(rating, day) AS closing_rating
FROM months JOIN daily_ratings USING (app_name)
WHERE day <= last_day(month)
GROUP BY ALL
