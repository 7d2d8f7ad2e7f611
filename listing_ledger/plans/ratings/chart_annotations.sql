-- uses: rating_states, typed_entries
WITH notes AS (
    SELECT DISTINCT app_name, rating_history_date::DATE AS day, rating_status AS note
    FROM rating_states
    WHERE day IS NOT NULL AND note IS NOT NULL
), versions AS (
    SELECT app_name, day AS version_day, max("update") AS version
    FROM typed_entries
    WHERE day IS NOT NULL AND "update" IS NOT NULL
    GROUP BY ALL
)
SELECT notes.*, version_day, version, (day - version_day)::INTEGER AS days_since
FROM notes ASOF LEFT JOIN versions ON notes.app_name = versions.app_name AND day >= version_day
