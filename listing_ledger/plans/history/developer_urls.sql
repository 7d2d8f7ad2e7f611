WITH named AS (
    SELECT batch_id, run_id,
        string_split(regexp_extract(split_part(url, '#', 1), '(?s)\?(.*)', 1), '=')[2] AS name
    FROM watchlist
    WHERE scrape = 'enable'
)
SELECT batch_id, run_id,
    'https://stats.example/dev/' || regexp_replace(name, '[\pZ\t-\r\x1c-\x1f\x85]+$', '') || '/' AS developer_url,
    replace(replace(string_split(developer_url, '/')[-2], '+', ''), '%20', '') AS developer,
    CASE WHEN name IS NULL THEN 'bad_url' END AS reason
FROM named
