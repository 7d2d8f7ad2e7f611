-- Changelog entries with their dates, tags and install level.
SELECT *, date::DATE AS day
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|[A-Za-z]+ \d\d?, \d{4}')
            THEN try_strptime(date_text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%b %d, %Y', '%B %d, %Y'])
        END AS date,
        CASE WHEN regexp_full_match(status_text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|[A-Za-z]+ \d\d?, \d{4}')
            THEN try_strptime(status_text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%b %d, %Y', '%B %d, %Y'])
        END AS status,
        regexp_extract_all(description, '.*installs')[1] AS installs,
        regexp_extract_all(description, 'Version.*')[1] AS "update",
        replace(regexp_extract_all(description, '([1-9][0-9,]{0,14})\+ installs', 1)[1], ',', '')::BIGINT AS level
    FROM changelog_entries
)
