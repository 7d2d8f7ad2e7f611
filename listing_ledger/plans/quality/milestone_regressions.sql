-- uses: typed_entries
WITH milestones AS (SELECT DISTINCT app_name, day, level FROM typed_entries WHERE day IS NOT NULL AND level IS NOT NULL)
SELECT later.*, earlier.level AS peak_level, earlier.day AS peak_day
FROM milestones later
JOIN milestones earlier ON earlier.app_name = later.app_name AND earlier.day < later.day AND earlier.level > later.level
QUALIFY row_number() OVER (PARTITION BY later.app_name, later.day, later.level ORDER BY peak_level DESC, peak_day) = 1
