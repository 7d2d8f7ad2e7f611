-- A line goes if it lies within three consecutive non-blank lines that also occur earlier. A non-blank line also goes
-- if it occurs earlier itself, unless it has both fewer than 10 bytes and fewer than 5 occurrences.
WITH lines AS (
    SELECT doc_id, number - 1 AS number, line, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM documents, unnest(string_split(nullif(text, ''), chr(10))) WITH ORDINALITY AS split(line, number)
), runs AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER next AS last_line,
           [trimmed, lead(trimmed) OVER next, lead(trimmed, 2) OVER next] AS run
    FROM lines
    WHERE trimmed <> ''
    WINDOW next AS (PARTITION BY doc_id ORDER BY number)
), gone AS (
    SELECT doc_id, unnest(range(first_line, last_line + 1)) AS number, true AS removed
    FROM (
        SELECT * FROM runs WHERE last_line IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first_line) > 1
    )
    UNION
    SELECT doc_id, number, true
    FROM lines
    WHERE trimmed <> ''
    QUALIFY row_number() OVER (PARTITION BY trimmed ORDER BY doc_id, number) > 1
        AND (strlen(trimmed) >= 10 OR count(*) OVER (PARTITION BY trimmed) >= 5)
)
SELECT doc_id, count(number) AS n_lines, count(removed) AS n_removed,
       coalesce(string_agg(number, ' ' ORDER BY number) FILTER (removed), '') AS removed_lines,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL), left(any_value(text), 0)) AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN gone USING (doc_id, number)
GROUP BY doc_id
