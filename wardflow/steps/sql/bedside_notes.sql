-- uses: renamed_notes
SELECT * FROM renamed_notes WHERE category IN ('Physician ', 'Nursing', 'Nursing/other')
