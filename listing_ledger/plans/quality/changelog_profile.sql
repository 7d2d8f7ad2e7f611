-- uses: typed_entries
WITH spelled AS (
    SELECT *, date_trunc('month', fetched_at)::DATE AS month,
        CASE
            WHEN date_text IS NULL THEN 'missing'
            WHEN date IS NULL THEN 'unreadable'
            WHEN date_text LIKE '____-__-__' THEN 'iso'
            WHEN date_text LIKE '____-__-__ %' THEN 'iso_time'
            WHEN date_text LIKE '___ %' THEN 'short'
            ELSE 'long'
        END AS date_form
    FROM typed_entries
)
SELECT month, date_form, count(*) AS entries, count(*) / sum(count(*)) OVER (PARTITION BY month) AS share,
    count(DISTINCT app_name) AS apps, count(*) - count(description) AS null_descriptions,
    max(length(description)) AS longest_description
FROM spelled
GROUP BY month, date_form
