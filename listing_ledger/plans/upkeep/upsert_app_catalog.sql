-- uses: app_summary, developer_urls
WITH seen AS (SELECT batch_id, app_name, max(fetched_at) AS seen_at FROM changelog_entries GROUP BY ALL)
SELECT app_name, batch_id, developer, min(seen_at) OVER (PARTITION BY app_name) AS first_seen_at, seen_at,
    release_date, app_category, latest_date, latest_installs
FROM app_summary JOIN seen USING (batch_id, app_name) LEFT JOIN developer_urls USING (batch_id)
QUALIFY row_number() OVER (PARTITION BY app_name ORDER BY seen_at DESC, batch_id DESC) = 1
