-- needs: flagged_versions
SELECT * FROM flagged_versions WHERE source = 'calls'
