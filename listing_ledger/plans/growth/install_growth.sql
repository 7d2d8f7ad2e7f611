-- uses: reached_levels
SELECT *, lag(level) OVER ladder AS previous_level, (reached_on - lag(reached_on) OVER ladder)::INTEGER AS days,
    CASE WHEN days > 0 THEN (level - previous_level) / days END AS installs_per_day
FROM reached_levels
WINDOW ladder AS (PARTITION BY app_name ORDER BY level)
