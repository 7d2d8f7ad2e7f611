-- One row per item of each well-formed payload.
-- uses: decoded_payloads
WITH points AS (
    SELECT batch_id, page_seq, app_name, unnest(range(len(points))) AS point_pos, unnest(points) AS point
    FROM decoded_payloads
    WHERE well_formed
), items AS (
    SELECT * EXCLUDE (point),
        unnest(range(json_array_length(point)::BIGINT)) AS item_pos, unnest(json_extract(point, '$[*]')) AS item
    FROM points
), typed AS (
    SELECT *,
        CASE
            WHEN json_type(item) = 'VARCHAR' THEN 'string'
            WHEN json_type(item) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN 'number'
            WHEN json_type(item) = 'OBJECT' THEN 'object'
            ELSE 'other'
        END AS kind,
        CASE
            WHEN kind = 'string' THEN json_extract_string(item, '$')
            WHEN json_type(item, '$.annotationText') = 'VARCHAR' THEN json_extract_string(item, '$.annotationText')
        END AS text_value,
        CASE WHEN kind = 'number' THEN try_cast(item AS DOUBLE) END AS number_value
    FROM items
)
SELECT *,
    row_number() OVER (PARTITION BY batch_id, page_seq ORDER BY point_pos, item_pos) - 1 AS pos,
    CASE WHEN regexp_full_match(text_value, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|[A-Za-z]+ \d\d?, \d{4}')
        THEN try_strptime(text_value, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%b %d, %Y', '%B %d, %Y'])
    END AS date
FROM typed
