-- uses: typed_entries
WITH tagged AS (
    SELECT DISTINCT *, CASE
        WHEN "update" IS NOT NULL AND installs IS NOT NULL THEN 'both'
        WHEN "update" IS NOT NULL THEN 'update'
        WHEN installs IS NOT NULL THEN 'installs'
        ELSE 'none'
    END AS tag
    FROM typed_entries
)
SELECT change_type, tag, count(*) AS entries,
    count(*) / sum(count(*)) OVER (PARTITION BY change_type) AS share_of_type,
    count(*) / sum(count(*)) OVER (PARTITION BY tag) AS share_of_tag
FROM tagged
GROUP BY change_type, tag
