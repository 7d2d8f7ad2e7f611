-- uses: visit_votes
SELECT app_name, votes, all_stars / nullif(votes, 0) AS mean_stars, one_star / nullif(votes, 0) AS one_star_share,
    (all_stars + 100 * (sum(all_stars) OVER () / nullif(sum(votes) OVER (), 0))) / (votes + 100) AS score
FROM (
    FROM visit_votes
    QUALIFY row_number() OVER (PARTITION BY app_name ORDER BY fetched_at DESC, batch_id DESC, page_seq DESC) = 1
)
