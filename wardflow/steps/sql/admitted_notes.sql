-- uses: renamed_notes
SELECT * FROM renamed_notes WHERE admission_id IS NOT NULL
