-- The rows that predict_category labels.
-- uses: app_facts
SELECT app_name, category FROM app_facts
