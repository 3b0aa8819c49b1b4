-- uses: register_summary
SELECT * FROM register_summary
