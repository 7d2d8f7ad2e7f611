-- uses: decoded_payloads, payload_items
WITH findings AS (
    SELECT batch_id, page_seq, count(*) AS items,
        bool_or(pos = 0 AND kind IN ('number', 'object')) AS starts_undated,
        bool_or(kind = 'object' AND NOT json_exists(item, '$.annotationText')) AS lacks_annotation,
        bool_or(kind = 'string' AND text_value <> '' AND date IS NULL) AS has_bad_date
    FROM payload_items
    GROUP BY ALL
)
SELECT batch_id, page_seq, app_name,
    CASE
        WHEN payload IS NULL THEN 'no_payload'
        WHEN NOT well_formed THEN 'bad_payload'
        WHEN starts_undated THEN 'no_first_date'
        WHEN lacks_annotation THEN 'no_annotation'
        WHEN has_bad_date THEN 'bad_date'
    END AS reason,
    CASE WHEN well_formed THEN coalesce(items, 0) END AS item_count
FROM decoded_payloads LEFT JOIN findings USING (batch_id, page_seq)
