SELECT run_id, url, fetch_id, fetched_at, coalesce(final_url, url) AS final_url,
    string_split(coalesce(final_url, url), '/')[-1] AS app_name, length(html) AS html_chars,
    count(*) OVER (PARTITION BY run_id, url) AS fetches
FROM app_pages
QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY fetched_at DESC, fetch_id DESC) = 1
