-- uses: run_summaries
SELECT * EXCLUDE (run, review_permits) FROM run_summaries WHERE run = 'city'
