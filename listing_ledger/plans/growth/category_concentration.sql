-- uses: app_facts
WITH shares AS (
    SELECT category, developer, sum(installs) AS held,
        sum(installs) / sum(sum(installs)) OVER (PARTITION BY category) AS share
    FROM app_facts
    WHERE developer IS NOT NULL AND category IS NOT NULL AND installs IS NOT NULL
    GROUP BY category, developer
)
SELECT category, count(*) AS developers, sum(held)::BIGINT AS installs,
    first(developer ORDER BY held DESC, developer) AS top_developer, max(share) AS top_share, sum(share * share) AS hhi
FROM shares
GROUP BY ALL
