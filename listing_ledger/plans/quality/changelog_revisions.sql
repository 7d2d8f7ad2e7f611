-- uses: typed_entries
WITH snapshots AS (
    SELECT DISTINCT app_name, fetched_at::DATE AS crawl_day, date, description
    FROM typed_entries
    QUALIFY rank() OVER (
        PARTITION BY app_name, fetched_at::DATE ORDER BY fetched_at DESC, batch_id DESC, page_seq DESC
    ) = 1
), steps AS (
    SELECT app_name, crawl_day AS seen_day,
        lag(crawl_day) OVER (PARTITION BY app_name ORDER BY crawl_day) AS previous_day
    FROM (SELECT DISTINCT app_name, crawl_day FROM snapshots)
    QUALIFY previous_day IS NOT NULL
), newer AS (
    SELECT app_name, seen_day, date, description, previous_day
    FROM steps JOIN snapshots USING (app_name)
    WHERE crawl_day = seen_day
), older AS (
    SELECT app_name, seen_day, date, description, previous_day
    FROM steps JOIN snapshots USING (app_name)
    WHERE crawl_day = previous_day
)
SELECT *, 'added' AS change, coalesce(date < previous_day, false) AS backdated FROM (FROM newer EXCEPT FROM older)
UNION ALL
SELECT *, 'removed', false FROM (FROM older EXCEPT FROM newer)
