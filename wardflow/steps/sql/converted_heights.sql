-- uses: converted_rows
SELECT * FROM converted_rows WHERE variable = 'height'
