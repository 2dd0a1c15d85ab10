WITH fields (table_name, column_name, texts) AS (
    SELECT 'patients', 'dod', list(coalesce(dod, '')) FROM patients
    UNION ALL SELECT 'admissions', 'admittime', list(coalesce(admittime, '')) FROM admissions
    UNION ALL SELECT 'admissions', 'dischtime', list(coalesce(dischtime, '')) FROM admissions
    UNION ALL SELECT 'admissions', 'deathtime', list(coalesce(deathtime, '')) FROM admissions
    UNION ALL SELECT 'icu_stays', 'intime', list(coalesce(intime, '')) FROM icu_stays
    UNION ALL SELECT 'icu_stays', 'outtime', list(coalesce(outtime, '')) FROM icu_stays
    UNION ALL SELECT 'legacy_patients', 'dob', list(coalesce(dob, '')) FROM legacy_patients
    UNION ALL SELECT 'legacy_patients', 'dod', list(coalesce(dod, '')) FROM legacy_patients
    UNION ALL SELECT 'legacy_admissions', 'admittime', list(coalesce(admittime, '')) FROM legacy_admissions
    UNION ALL SELECT 'legacy_admissions', 'dischtime', list(coalesce(dischtime, '')) FROM legacy_admissions
    UNION ALL SELECT 'legacy_admissions', 'deathtime', list(coalesce(deathtime, '')) FROM legacy_admissions
), parsed AS (
    SELECT table_name, column_name, text, try_strptime(text, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS time
    FROM (SELECT table_name, column_name, unnest(coalesce(texts, [NULL])) AS text FROM fields)
), judged AS (
    SELECT *, CASE
        WHEN text = '' THEN 'missing'
        WHEN year(time) > 0 AND text = strftime(time, '%Y-%m-%d %H:%M:%S') THEN 'full'
        WHEN year(time) > 0 AND text = strftime(time, '%Y-%m-%d') THEN 'date'
        WHEN text IS NOT NULL THEN 'unreadable'
    END AS form
    FROM parsed
)
SELECT
    table_name, column_name,
    count(*) FILTER (form = 'missing') AS missing_count, count(*) FILTER (form = 'full') AS full_count,
    count(*) FILTER (form = 'date') AS date_only_count, count(*) FILTER (form = 'unreadable') AS unreadable_count,
    min(time) FILTER (form IN ('full', 'date')) AS earliest, max(time) FILTER (form IN ('full', 'date')) AS latest
FROM judged
GROUP BY ALL
