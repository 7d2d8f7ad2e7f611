-- uses: typed_entries
SELECT app_name, date AS latest_date, label AS latest_installs,
    coalesce(lead(date) OVER newest_first, date) AS previous_date,
    coalesce(lead(label) OVER newest_first, label) AS previous_installs
FROM (SELECT DISTINCT app_name, date, replace(installs, 'installs', '') AS label FROM typed_entries)
WHERE date IS NOT NULL AND label IS NOT NULL
WINDOW newest_first AS (PARTITION BY app_name ORDER BY date DESC, label DESC)
QUALIFY row_number() OVER newest_first = 1
