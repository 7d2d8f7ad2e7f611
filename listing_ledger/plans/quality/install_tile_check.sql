-- uses: typed_entries, clean_tiles
WITH shown AS (
    SELECT batch_id, page_seq, app_name,
        replace(regexp_extract_all(tile_text, '([1-9][0-9,]{0,14})\+', 1)[1], ',', '')::BIGINT AS tile_level
    FROM clean_tiles
    WHERE tile_key = 'downloads'
    QUALIFY row_number() OVER (PARTITION BY batch_id, page_seq ORDER BY pos DESC) = 1
), logged AS (
    SELECT batch_id, page_seq, max(level) AS changelog_level FROM typed_entries GROUP BY ALL
)
SELECT *, CASE
    WHEN changelog_level IS NULL THEN 'no_milestone'
    WHEN tile_level > changelog_level THEN 'tile_higher'
    ELSE 'tile_lower'
END AS finding
FROM shown LEFT JOIN logged USING (batch_id, page_seq)
WHERE tile_level IS NOT NULL AND tile_level IS DISTINCT FROM changelog_level
