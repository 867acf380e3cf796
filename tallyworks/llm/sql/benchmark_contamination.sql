WITH docs AS (
    SELECT doc_id, ${plain_words} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, ${plain_words} AS words FROM benchmark
), patterns AS (
    SELECT DISTINCT item, least(len(words), 13) AS size,
           array_to_string(words[start:start + 12], ' ') AS passage
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 11, 2))) AS start FROM items)
    WHERE len(words) > 0
), passages AS (
    SELECT doc_id, start, array_to_string(words[start:start + size - 1], ' ') AS passage
    FROM (
        SELECT *, unnest(range(1, len(words) - size + 2)) AS start
        FROM docs, (SELECT DISTINCT size FROM patterns)
    )
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item))) AS found
    FROM (
        SELECT doc_id, item, unnest(range(start, start + size)) AS place
        FROM passages JOIN patterns USING (passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
