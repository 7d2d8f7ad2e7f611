-- uses: download_history
WITH padded AS (
    SELECT * REPLACE (regexp_extract(
        release_description,
        '(?:^|[^\pL\pM\pN_])in([^\pL\pM\pN_\n](?:[^\n]*[^\pL\pM\pN_\n])?)for(?:[^\pL\pM\pN_]|$)',
        1
    ) AS app_category)
    FROM download_history
    JOIN (SELECT DISTINCT batch_id, page_seq, pos, change_type FROM changelog_entries) USING (batch_id, page_seq, pos)
)
SELECT * REPLACE (
    regexp_replace(latest_installs, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
        AS latest_installs,
    regexp_replace(previous_installs, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
        AS previous_installs,
    nullif(regexp_replace(app_category, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), '')
        AS app_category
)
FROM padded
