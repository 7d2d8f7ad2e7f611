SELECT regexp_replace(description, '[0-9][0-9.,]*', '#', 'g') AS wording, count(*) AS entries,
    regexp_matches(wording, 'Version|installs') AS tagged
FROM changelog_entries
WHERE description IS NOT NULL
GROUP BY wording
HAVING 200 * count(*) >= (SELECT count(description) FROM changelog_entries)
