-- uses: clean_tiles
WITH observed AS (
    FROM clean_tiles
    QUALIFY row_number() OVER (
        PARTITION BY app_name, tile_key, fetched_at ORDER BY batch_id DESC, page_seq DESC, pos DESC
    ) = 1
), starts AS (
    SELECT *, row_number() OVER in_time AS nth, count(*) OVER (PARTITION BY app_name, tile_key) AS total
    FROM observed
    WINDOW in_time AS (PARTITION BY app_name, tile_key ORDER BY fetched_at)
    QUALIFY tile_value IS DISTINCT FROM lag(tile_value) OVER in_time
)
SELECT app_name, tile_key, fetched_at AS valid_from, lead(fetched_at) OVER in_order AS valid_to, tile_value,
    coalesce(lead(nth) OVER in_order, total + 1) - nth AS observations
FROM starts
WINDOW in_order AS (PARTITION BY app_name, tile_key ORDER BY fetched_at)
