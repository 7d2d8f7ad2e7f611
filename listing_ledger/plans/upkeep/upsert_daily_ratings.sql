-- uses: daily_ratings
SELECT app_name, day, rating, fetched_at FROM daily_ratings
