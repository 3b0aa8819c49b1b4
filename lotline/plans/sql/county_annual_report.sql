-- uses: run_summaries
SELECT * EXCLUDE (run) FROM run_summaries WHERE run = 'county'
