-- uses: payload_items
SELECT batch_id, page_seq, point_pos, item_pos, kind, text_value, number_value FROM payload_items
