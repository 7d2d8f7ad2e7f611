-- uses: download_history, rating_history
WITH snapshots AS (
    SELECT 'download' AS history, *
    FROM (SELECT batch_id, app_name, count(*) AS size FROM download_history GROUP BY ALL)
    NATURAL JOIN (SELECT batch_id, app_name, max(fetched_at) AS fetched_at FROM changelog_entries GROUP BY ALL)
    UNION ALL
    SELECT 'rating', *
    FROM (SELECT batch_id, app_name, count(*) AS size FROM rating_history GROUP BY ALL)
    NATURAL JOIN (SELECT batch_id, app_name, max(fetched_at) AS fetched_at FROM rating_payloads GROUP BY ALL)
), judged AS (
    SELECT *, fetched_at >= TIMESTAMP '2024-07-01' OR app_name = '' OR 1 = row_number() OVER (
        PARTITION BY history, app_name, date_trunc('quarter', fetched_at) ORDER BY fetched_at DESC, batch_id DESC
    ) AS stays
    FROM snapshots
)
SELECT history, app_name,
    sum(size * stays::INT)::BIGINT AS rows_kept, sum(size * (NOT stays)::INT)::BIGINT AS rows_archived,
    count(*) FILTER (stays) AS snapshots_kept, count(*) FILTER (NOT stays) AS snapshots_archived,
    first(batch_id ORDER BY fetched_at, batch_id) FILTER (stays) AS oldest_batch_id
FROM judged
GROUP BY history, app_name
