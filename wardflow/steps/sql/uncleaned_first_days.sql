-- uses: daily_note_documents
SELECT * EXCLUDE (day_no) FROM daily_note_documents WHERE day_no = 1
