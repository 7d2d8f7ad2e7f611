WITH RECURSIVE latest AS (
    SELECT url, nullif(final_url, url) AS target
    FROM app_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
), walks AS (
    SELECT url, [url] AS path FROM latest
    UNION ALL
    SELECT walks.url, list_append(path, target)
    FROM walks JOIN latest ON latest.url = path[-1]
    WHERE target IS NOT NULL AND len(path) = list_unique(path)
), ends AS (
    SELECT url, path, len(path) > list_unique(path) AS looped
    FROM walks
    QUALIFY len(path) = max(len(path)) OVER (PARTITION BY url)
)
SELECT url, CASE WHEN NOT looped THEN path[-1] END AS current_url, CASE WHEN NOT looped THEN len(path) - 1 END AS hops,
    looped
FROM ends
