-- uses: renamed_notes
SELECT * FROM renamed_notes WHERE iserror IS NULL
