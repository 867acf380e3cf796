WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word FROM docs
), repeats AS (
    SELECT doc_id, start
    FROM (SELECT *, unnest(range(1, len(words) - 11)) AS start FROM docs)
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY array_to_string(words[start:start + 12], ' '))
), removed AS (
    SELECT doc_id, unnest(range(start, start + 13)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM places ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
