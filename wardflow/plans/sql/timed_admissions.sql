-- admissions with the hand-entered times read; unreadable ones are null.
SELECT
    subject_id, hadm_id,
    try_cast(nullif(regexp_extract(
        COLUMNS('^(admittime|dischtime|deathtime)$'),
        '^(\d\d\d[1-9]|\d\d[1-9]0|\d[1-9]00|[1-9]000)-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$'
    ), '') AS TIMESTAMP) AS '\1'
FROM admissions
