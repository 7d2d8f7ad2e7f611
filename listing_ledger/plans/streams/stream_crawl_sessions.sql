WITH visits AS (
    SELECT *,
        fetched_at > lag(fetched_at) OVER (PARTITION BY batch_id ORDER BY fetched_at) + INTERVAL 300 SECOND AS stalled
    FROM (SELECT DISTINCT batch_id, page_seq, fetched_at FROM rating_payloads)
), numbered AS (
    SELECT *, count(*) FILTER (stalled) OVER (PARTITION BY batch_id ORDER BY fetched_at) AS session FROM visits
)
SELECT batch_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS visits,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 / nullif(count(*) - 1, 0) AS seconds_per_page
FROM numbered
GROUP BY batch_id, session
