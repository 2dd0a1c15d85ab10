-- Every document's log10 probability under add-half unigram counts of the documents in `training_ids`.
WITH tokens AS MATERIALIZED (
    SELECT doc_id,
           unnest(list_append(
               regexp_extract_all(
                   translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^\x20\x09-\x0D]+'),
               'end of text')) AS token
    FROM documents
), counts AS MATERIALIZED (
    SELECT token, count(*) AS c FROM tokens SEMI JOIN training_ids USING (doc_id) GROUP BY token
)
SELECT doc_id,
       count(*) AS n_tokens,
       count(c) AS n_known,
       (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (SELECT sum(c) + 0.5 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id
