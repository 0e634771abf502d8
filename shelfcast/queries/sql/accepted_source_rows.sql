-- The typed rows of the files without any bad value.
-- uses: typed_source_rows
SELECT * EXCLUDE (row_id, bad_columns)
FROM typed_source_rows
WHERE source_file NOT IN (SELECT source_file FROM typed_source_rows WHERE len(bad_columns) > 0)
