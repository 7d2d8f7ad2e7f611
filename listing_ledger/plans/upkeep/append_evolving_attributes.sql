-- uses: clean_tiles
WITH cells AS (
    SELECT date_trunc('month', fetched_at) AS month, batch_id, page_seq, arg_max(tile_value, pos) AS value,
        CASE
            WHEN tile_key IN (
                '', 'batch_id', 'page_seq', 'pos', 'app_name', 'date', 'status', 'description', 'installs', 'update'
            ) THEN 'tile_' || tile_key
            ELSE tile_key
        END AS column_name
    FROM clean_tiles
    GROUP BY ALL
)
SELECT column_name, count(*) AS filled_rows,
    (SELECT count(DISTINCT (month, batch_id, page_seq)) FROM cells) - count(*) AS null_rows,
    count(DISTINCT value) AS distinct_values
FROM cells
GROUP BY column_name
