-- uses: typed_entries
WITH releases AS (
    SELECT *, regexp_extract(
        description, '(?:^|[^\pL\pM\pN_])in([^\pL\pM\pN_\n](?:[^\n]*[^\pL\pM\pN_\n])?)for(?:[^\pL\pM\pN_]|$)', 1
    ) AS padded
    FROM typed_entries
    WHERE "update" IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_name ORDER BY date NULLS LAST, batch_id, page_seq, pos) = 1
)
SELECT app_name, date AS release_date, description AS release_description, year(date)::INTEGER AS release_year,
    "update" AS version,
    nullif(regexp_replace(padded, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), '') AS category
FROM releases
