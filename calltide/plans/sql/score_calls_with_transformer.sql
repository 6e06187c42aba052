-- Without a transformer, the base word weights score.
-- needs: register_and_score
SELECT * EXCLUDE (model_version) FROM register_and_score
