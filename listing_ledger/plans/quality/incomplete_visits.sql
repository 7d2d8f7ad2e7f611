SELECT batch_id, page_seq, min(app_name) AS app_name,
    count(DISTINCT entry) AS entries, count(DISTINCT tile) AS tiles, count(DISTINCT block) AS star_blocks,
    count(payload) > 0 AS has_payload
FROM (
    SELECT batch_id, page_seq, app_name, pos AS entry FROM changelog_entries
    UNION ALL BY NAME SELECT batch_id, page_seq, app_name, pos AS tile FROM info_tiles
    UNION ALL BY NAME SELECT batch_id, page_seq, app_name, pos AS block FROM star_cells
    UNION ALL BY NAME SELECT batch_id, page_seq, app_name, payload FROM rating_payloads
)
GROUP BY batch_id, page_seq
HAVING entries = 0 OR tiles = 0 OR star_blocks = 0 OR NOT has_payload
