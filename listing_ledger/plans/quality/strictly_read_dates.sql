-- The texts that parse_free_form_dates reads, with the date of those in a standard spelling.
-- uses: typed_entries, payload_items
SELECT 'changelog' AS source, date_text, date FROM typed_entries WHERE date_text IS NOT NULL
UNION ALL
SELECT 'rating', text_value, date
FROM rating_payloads JOIN payload_items USING (batch_id, page_seq)
WHERE kind = 'string'
