-- uses: daily_ratings
SELECT now.app_name, now.day, now.rating, past.rating AS peak, past.day AS peak_day,
    round(past.rating - now.rating, 6) AS fall
FROM daily_ratings now JOIN daily_ratings past ON past.app_name = now.app_name AND now.day - past.day BETWEEN 1 AND 60
QUALIFY row_number() OVER (PARTITION BY now.app_name, now.day ORDER BY peak DESC, peak_day DESC) = 1 AND fall >= 0.5
