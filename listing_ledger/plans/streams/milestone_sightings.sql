-- The rows of which stream_milestone_alerts announces one per app and level.
-- uses: typed_entries
SELECT DISTINCT app_name, level, batch_id, fetched_at FROM typed_entries WHERE level IS NOT NULL
