-- The basic measures of every document, and the verdict of the standard quality rules.
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text FROM documents
), split AS MATERIALIZED (
    SELECT *,
           regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
), runs AS (
    SELECT row, start, string_agg(word, ' ') OVER ahead AS run
    FROM (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split)
    WINDOW ahead AS (PARTITION BY row ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
), repeated AS (
    SELECT row, start FROM runs QUALIFY count(*) OVER (PARTITION BY row, run) > 1
), covered AS (
    SELECT row, count(DISTINCT word) AS n_repeat_words
    FROM (SELECT row, unnest(range(start, start + 8)) AS word FROM repeated)
    GROUP BY row
), measured AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
           length(regexp_replace(text, '[^A-Z]', '', 'g')) AS n_capitals,
           length(regexp_replace(text, '[^0-9]', '', 'g')) AS n_digits,
           len(lines) AS n_lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len([place FOR place IN range(1, len(words)) IF words[place] = words[place + 1]]) AS n_echo_words,
           coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM split LEFT JOIN covered USING (row)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed
           AND 10 * n_symbols <= n_words
           AND 10 * n_capitals <= 3 * word_chars
           AND 2 * n_digits <= word_chars
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 10 * n_dup_lines <= 7 * n_lines
           AND 10 * n_echo_words <= 3 * n_words AS kept
FROM measured
