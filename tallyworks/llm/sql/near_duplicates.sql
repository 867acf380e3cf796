WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all(${lower_text}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 1], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words), 2))) AS start FROM docs)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM docs LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (
        SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
        FROM shingles one JOIN shingles other USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes one ON a = one.doc_id
    JOIN sizes other ON b = other.doc_id
    WHERE 100 * common >= 80 * (one.n_shingles + other.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS origin FROM docs
    UNION
    SELECT b, origin FROM reached JOIN links ON doc_id = a
)
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
