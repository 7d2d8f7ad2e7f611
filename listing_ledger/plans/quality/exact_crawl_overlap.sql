-- What approx_crawl_overlap estimates.
-- uses: typed_entries
WITH seen AS (
    SELECT date_trunc('month', fetched_at)::DATE AS month, list(DISTINCT entry) AS entries
    FROM (SELECT fetched_at, dense_rank() OVER (ORDER BY app_name, date, description) AS entry FROM typed_entries)
    GROUP BY ALL
)
SELECT a.month AS month_a, b.month AS month_b, list_unique(a.entries || b.entries)::BIGINT AS in_either,
    len(a.entries) + len(b.entries) - in_either AS in_both
FROM seen a JOIN seen b ON a.month < b.month
