-- uses: typed_entries, reached_levels
WITH changes AS (
    SELECT app_name, day AS valid_from, string_split(replace(replace(description, 'free', '0'), '$', ''), ' ') AS words
    FROM typed_entries
    WHERE day IS NOT NULL
        AND regexp_full_match(description, 'Price changed from (free|\$\d{1,8}\.\d\d) to (free|\$\d{1,8}\.\d\d)')
    QUALIFY row_number() OVER (
        PARTITION BY app_name, day ORDER BY fetched_at DESC, batch_id DESC, page_seq DESC, pos
    ) = 1
), periods AS (
    SELECT app_name, valid_from, lead(valid_from) OVER (PARTITION BY app_name ORDER BY valid_from) AS valid_to,
        words[4]::DECIMAL(10, 2) AS old_price, words[6]::DECIMAL(10, 2) AS price
    FROM changes
)
SELECT periods.*,
    count(*) FILTER (reached_on >= valid_from AND coalesce(reached_on < valid_to, true)) AS levels_reached
FROM periods LEFT JOIN reached_levels USING (app_name)
GROUP BY ALL
