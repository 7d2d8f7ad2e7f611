-- uses: typed_entries
SELECT app_name, date, description, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM typed_entries
GROUP BY ALL
