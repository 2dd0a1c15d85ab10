-- uses: build_counts
SELECT table_name, 'built' AS action, row_count, patient_count, admission_count FROM build_counts
