-- needs: attach_scores
SELECT * EXCLUDE (app_tag, nps, ncr) FROM attach_scores
