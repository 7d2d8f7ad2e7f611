WITH unique_rows AS (
    SELECT *, app_name = '' OR page_seq = min(page_seq) OVER (PARTITION BY batch_id, app_name) AS kept
    FROM (SELECT *, count(*) AS deliveries FROM changelog_entries GROUP BY ALL)
)
SELECT batch_id, sum(deliveries)::BIGINT AS rows_in, sum(deliveries - 1)::BIGINT AS copies,
    count(*) FILTER (NOT kept) AS revisits, count(*) FILTER (kept) AS rows_kept
FROM unique_rows
GROUP BY ALL
