-- The most recently crawled rating of each app and day.
-- uses: decoded_payloads
WITH points AS (
    SELECT app_name, fetched_at, batch_id, page_seq, unnest(range(len(points))) AS point_pos, unnest(points) AS point
    FROM decoded_payloads
), rated AS (
    SELECT *, json_extract_string(point, '$[0]') AS date_text,
        CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|[A-Za-z]+ \d\d?, \d{4}')
            THEN try_strptime(date_text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%b %d, %Y', '%B %d, %Y'])
        END::DATE AS day,
        try_cast(json_extract(point, '$[1]') AS DOUBLE) AS rating
    FROM points
    WHERE json_type(point, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)
SELECT app_name, day, rating, fetched_at
FROM rated
WHERE day IS NOT NULL AND rating <> 0
QUALIFY row_number() OVER (
    PARTITION BY app_name, day ORDER BY fetched_at DESC, batch_id DESC, page_seq DESC, point_pos DESC
) = 1
