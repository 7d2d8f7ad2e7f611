-- uses: rating_states
SELECT batch_id, page_seq, point_pos, app_name, rating_history_date, rating_moving_avg, rating_status
FROM rating_states
QUALIFY item_pos = max(item_pos) OVER (PARTITION BY batch_id, page_seq, point_pos)
