-- The first day on which each app showed each install level.
-- uses: typed_entries
SELECT app_name, level, min(day) AS reached_on
FROM typed_entries
WHERE level IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
