-- uses: daily_ratings
WITH fitted AS (
    SELECT app_name, count(*) AS points, min(day) AS first_day, max(day) AS last_day,
        regr_intercept(rating, elapsed) AS fitted_first,
        regr_intercept(rating, elapsed) + regr_slope(rating, elapsed) * max(elapsed) AS fitted_last
    FROM (SELECT *, day - min(day) OVER (PARTITION BY app_name) AS elapsed FROM daily_ratings)
    GROUP BY app_name
    HAVING points >= 3
)
SELECT *, CASE
    WHEN round(fitted_last - fitted_first, 6) > 0.1 THEN 'up'
    WHEN round(fitted_last - fitted_first, 6) < -0.1 THEN 'down'
    ELSE 'flat'
END AS direction
FROM fitted
