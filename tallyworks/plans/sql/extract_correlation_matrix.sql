WITH sums AS MATERIALIZED (
    SELECT row_number() OVER () AS n, * FROM ${line_up_sums} WHERE annee = 2022 AND tour = 1
), cells AS (
    SELECT n, name, value::DOUBLE AS value
    FROM sums UNPIVOT (
        value FOR name IN (inscrits, abstentions, votants, exprimes, blancs_nuls, annee, tour))
    UNION ALL
    SELECT n, 'voix' || entry.slot, coalesce(sum(entry.voix), 0)
    FROM (SELECT n, unnest(entries) AS entry FROM sums)
    GROUP BY ALL
), names AS (
    SELECT unnest(['inscrits', 'abstentions', 'votants', 'exprimes', 'blancs_nuls', 'annee', 'tour']
                  || ['voix' || slot FOR slot IN range(1, 13)]) AS name
), figures AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS n_pairs,
           CASE WHEN count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1
                THEN corr(a.value, b.value) END AS correlation
    FROM cells a JOIN cells b USING (n)
    GROUP BY a.name, b.name
)
SELECT column_a, column_b, coalesce(n_pairs, 0) AS n_pairs, correlation
FROM (SELECT name AS column_a, unnest((SELECT list(name) FROM names)) AS column_b FROM names)
LEFT JOIN figures USING (column_a, column_b)
