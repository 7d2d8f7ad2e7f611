-- uses: clean_tiles
WITH tiles AS (
    SELECT run_id, started_at, batch_id, page_seq, tile_key
    FROM clean_tiles JOIN watchlist USING (batch_id) JOIN crawl_runs USING (run_id)
), grid AS (
    SELECT run_id, started_at, all_visits, unnest((SELECT list(DISTINCT tile_key) FROM tiles)) AS tile_key
    FROM (SELECT run_id, started_at, count(DISTINCT (batch_id, page_seq)) AS all_visits FROM tiles GROUP BY ALL)
), shares AS (
    SELECT run_id, started_at, tile_key, coalesce(found, 0) AS visits, visits / all_visits AS share
    FROM grid
    LEFT JOIN (SELECT run_id, tile_key, count(DISTINCT (batch_id, page_seq)) AS found FROM tiles GROUP BY ALL)
        USING (run_id, tile_key)
)
SELECT run_id, tile_key, visits, share,
    lag(share) OVER (PARTITION BY tile_key ORDER BY started_at, run_id) AS previous_share,
    CASE
        WHEN previous_share = 0 AND share > 0 THEN 'new'
        WHEN previous_share > 0 AND share = 0 THEN 'gone'
    END AS change
FROM shares
