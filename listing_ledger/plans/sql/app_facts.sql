-- One row per app: its release, category, highest level, last visit and developer.
-- uses: typed_entries, developer_urls
WITH releases AS (
    SELECT app_name, day AS released_on, regexp_extract_all(description, ' in ([^\n]+) for ', 1)[1] AS category
    FROM typed_entries
    WHERE "update" IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_name ORDER BY day, description) = 1
), last_visits AS (
    SELECT app_name, batch_id, fetched_at::DATE AS visited_on,
        max(level) FILTER (day IS NOT NULL) OVER (PARTITION BY app_name) AS installs
    FROM typed_entries
    QUALIFY row_number() OVER (PARTITION BY app_name ORDER BY fetched_at DESC, batch_id DESC) = 1
)
SELECT app_name, released_on, category, installs, visited_on, developer
FROM last_visits LEFT JOIN releases USING (app_name) LEFT JOIN developer_urls USING (batch_id)
