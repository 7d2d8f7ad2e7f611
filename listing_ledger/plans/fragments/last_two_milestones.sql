-- uses: typed_entries
WITH kept AS (
    SELECT batch_id, app_name, page_seq, pos, date, replace(installs, 'installs', '') AS label
    FROM typed_entries
    WHERE installs IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_id, app_name ORDER BY date NULLS LAST, page_seq, pos)
        > count(*) OVER (PARTITION BY batch_id, app_name) - 2
)
SELECT *, CASE WHEN date IS NOT NULL THEN row_number() OVER in_order END::INTEGER AS milestone_rank
FROM kept
WINDOW in_order AS (PARTITION BY batch_id, app_name ORDER BY date NULLS LAST, page_seq, pos)
