-- needs: emerging_issues
SELECT app_tag, call_hour, n_negative, baseline FROM emerging_issues WHERE is_emerging
