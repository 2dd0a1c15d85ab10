-- uses: converted_rows
SELECT * FROM converted_rows WHERE value IS NOT NULL
