-- What incremental_ingest reports, given the fragments of the pages that it accepts.
-- uses: download_history, rating_history
SELECT batch_id, app_name, count(downloaded) AS download_rows, count(*) - count(downloaded) AS rating_rows,
    max(release_date) AS release_date, max(app_category) AS app_category, max(latest_installs) AS latest_installs
FROM (SELECT *, true AS downloaded FROM download_history UNION ALL BY NAME FROM rating_history)
GROUP BY ALL
