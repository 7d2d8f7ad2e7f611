-- The rows that star_profile_segments clusters.
-- uses: star_scores
SELECT app_name, votes FROM star_scores WHERE votes >= 50
