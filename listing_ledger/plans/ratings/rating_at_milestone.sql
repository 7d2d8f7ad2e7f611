-- uses: reached_levels, daily_ratings
SELECT m.app_name, level, reached_on, r.day AS rating_day, rating
FROM reached_levels m ASOF LEFT JOIN daily_ratings r ON m.app_name = r.app_name AND reached_on >= r.day
