-- uses: typed_entries, last_two_milestones
WITH releases AS (
    SELECT batch_id, app_name, date AS release_date, description AS release_description,
        year(date)::INTEGER AS release_year,
        trim(regexp_extract_all(description, 'in(.*)for', 1)[1], 'app_category') AS app_category
    FROM typed_entries
    WHERE "update" IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_id, app_name ORDER BY date NULLS LAST, page_seq, pos) = 1
)
SELECT releases.*, one.date AS previous_date, one.label AS previous_installs,
    coalesce(two.date, one.date) AS latest_date, coalesce(two.label, one.label) AS latest_installs
FROM releases
LEFT JOIN (FROM last_two_milestones WHERE milestone_rank = 1) one USING (batch_id, app_name)
LEFT JOIN (FROM last_two_milestones WHERE milestone_rank = 2) two USING (batch_id, app_name)
