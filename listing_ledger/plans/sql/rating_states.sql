-- The date, rating and status after each item of each accepted payload.
-- uses: payload_items, quarantine_payloads
SELECT batch_id, page_seq, app_name, pos, point_pos, item_pos,
    arg_max_null(date, pos) FILTER (kind IN ('string', 'other')) OVER so_far AS rating_history_date,
    arg_max_null(nullif(number_value, 0), pos) FILTER (kind <> 'object') OVER so_far AS rating_moving_avg,
    CASE WHEN kind = 'object' THEN nullif(text_value, '') END AS rating_status
FROM payload_items SEMI JOIN (FROM quarantine_payloads WHERE reason IS NULL) USING (batch_id, page_seq)
WINDOW so_far AS (PARTITION BY batch_id, page_seq ORDER BY pos)
