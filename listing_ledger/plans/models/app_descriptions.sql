-- The rows that classify_change_type labels.
SELECT DISTINCT app_name, description FROM changelog_entries WHERE description IS NOT NULL
