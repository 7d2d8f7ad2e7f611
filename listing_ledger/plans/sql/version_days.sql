-- The distinct days on which each app shipped a version.
-- uses: typed_entries
SELECT DISTINCT app_name, day FROM typed_entries WHERE "update" IS NOT NULL AND day IS NOT NULL
