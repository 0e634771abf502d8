-- Complete, distinct raw lines, cleaned and flagged.
-- uses: staged_lines_by_batch
SELECT * EXCLUDE (batch_no) FROM staged_lines_by_batch
