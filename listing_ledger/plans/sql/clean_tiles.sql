-- Info tiles with their cleaned key and value.
SELECT *,
    lower(replace(replace(
        regexp_replace(tooltip, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), '.', ''), ' ', '_'
    )) AS tile_key,
    replace(
        regexp_replace(tile_text, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
        repeat(chr(10), 3), ' '
    ) AS tile_value
FROM info_tiles
