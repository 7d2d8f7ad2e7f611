-- uses: visit_votes
WITH daily AS (
    SELECT app_name, fetched_at::DATE AS day, votes
    FROM visit_votes
    QUALIFY row_number() OVER (PARTITION BY app_name, day ORDER BY fetched_at DESC, batch_id DESC, page_seq DESC) = 1
)
SELECT *, votes - lag(votes) OVER crawls AS gained, (day - lag(day) OVER crawls)::INTEGER AS days,
    gained / days AS votes_per_day
FROM daily
WINDOW crawls AS (PARTITION BY app_name ORDER BY day)
