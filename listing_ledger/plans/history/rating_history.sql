-- uses: rating_states
SELECT batch_id, page_seq, pos, app_name, rating_history_date, rating_moving_avg, rating_status,
    TIMESTAMP '2025-01-01' AS inserted_at
FROM rating_payloads JOIN rating_states USING (batch_id, page_seq, app_name)
