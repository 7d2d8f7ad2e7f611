-- The ratings from which approx_rating_quantiles picks.
-- uses: daily_ratings
SELECT date_trunc('month', day)::DATE AS month, list(rating ORDER BY rating) AS ratings FROM daily_ratings GROUP BY ALL
