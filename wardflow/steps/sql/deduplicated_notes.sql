-- uses: renamed_notes, first_filed_notes
SELECT * FROM renamed_notes SEMI JOIN first_filed_notes USING (row_id)
