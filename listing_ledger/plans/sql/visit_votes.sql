-- Per visit: its votes, their stars in total, and its one-star votes.
-- uses: star_pairs
WITH counts AS (
    SELECT *, regexp_replace(vote_text, '[\pZ\t-\r\x1c-\x1f\x85,]', '', 'g') AS digits,
        CASE WHEN regexp_full_match(digits, '[0-9]{1,12}') THEN digits::BIGINT ELSE 0 END AS n
    FROM star_pairs
    WHERE stars BETWEEN 1 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY app_name, fetched_at, batch_id, page_seq, stars ORDER BY pos DESC, place DESC
    ) = 1
)
SELECT app_name, fetched_at, batch_id, page_seq,
    coalesce(sum(n), 0)::BIGINT AS votes,
    coalesce(sum(n * stars), 0)::BIGINT AS all_stars,
    coalesce(sum(n) FILTER (stars = 1), 0)::BIGINT AS one_star
FROM (SELECT DISTINCT app_name, fetched_at, batch_id, page_seq FROM star_cells)
LEFT JOIN counts USING (app_name, fetched_at, batch_id, page_seq)
GROUP BY ALL
