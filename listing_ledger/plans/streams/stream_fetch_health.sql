SELECT run_id, date_trunc('hour', fetched_at) AS hour_start, count(*) AS fetches,
    count(*) FILTER (html IS NULL OR html = '') AS failed,
    count(*) FILTER (final_url <> url) AS redirected,
    count(*) FILTER (contains(coalesce(final_url, url), 'mature-warning')) AS warnings,
    count(*) FILTER (html <> '' AND NOT contains(html, 'var ratingHistoryData = ')) AS no_chart
FROM app_pages
GROUP BY ALL
