-- uses: typed_entries, widen_attributes, app_summary
SELECT batch_id, page_seq, pos, app_name, date, status, description,
    downloads, app_size, price, star_1, star_2, star_3, star_4, star_5, installs, "update",
    release_date, release_description, latest_date, latest_installs, previous_date, previous_installs,
    CASE WHEN release_description IS NOT NULL THEN TIMESTAMP '2025-01-01' END AS inserted_at,
    app_category, release_year
FROM typed_entries
LEFT JOIN widen_attributes USING (batch_id, page_seq)
LEFT JOIN app_summary USING (batch_id, app_name)
