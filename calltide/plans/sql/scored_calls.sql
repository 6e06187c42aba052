-- needs: scored_versions
SELECT * FROM scored_versions WHERE source = 'calls'
