-- uses: clean_tiles, star_pairs
WITH winners AS (
    FROM (
        SELECT batch_id, page_seq, tile_key AS key, tile_value AS value, 0 AS section, pos, 0 AS place FROM clean_tiles
        UNION ALL
        SELECT batch_id, page_seq, 'star_' || stars, vote_text, 1, pos, place FROM star_pairs
    )
    QUALIFY row_number() OVER (PARTITION BY batch_id, page_seq, key ORDER BY section DESC, pos DESC, place DESC) = 1
), maps AS (
    SELECT batch_id, page_seq, map_from_entries(list((key, value))) AS m FROM winners GROUP BY ALL
)
SELECT batch_id, page_seq,
    m['downloads'] AS downloads, m['avg_rating'] AS avg_rating, m['no_of_ratings'] AS no_of_ratings,
    m['app_size'] AS app_size, m['price'] AS price, m['min_os_version'] AS min_os_version,
    m['libraries'] AS libraries, m['privacy_score'] AS privacy_score,
    m['star_0'] AS star_0, m['star_1'] AS star_1, m['star_2'] AS star_2,
    m['star_3'] AS star_3, m['star_4'] AS star_4, m['star_5'] AS star_5
FROM (SELECT batch_id, page_seq FROM info_tiles UNION SELECT batch_id, page_seq FROM star_cells)
LEFT JOIN maps USING (batch_id, page_seq)
