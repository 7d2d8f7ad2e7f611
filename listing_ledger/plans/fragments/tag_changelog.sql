-- uses: typed_entries
SELECT batch_id, page_seq, pos, app_name, date, status, installs, "update" FROM typed_entries
