WITH cleaned AS MATERIALIZED ${municipal_load_rows},
elections AS (
    SELECT * FROM scrutins WHERE strip_accents(lower(rtrim(type, ' '))) = 'municipales'
), growth (table_name, rows_before, added) AS (
    SELECT 'bords_politiques', (SELECT count(*) FROM bords_politiques), count(*)
    FROM (SELECT strip_accents(lower(rtrim(bord_pol, ' '))) FROM cleaned WHERE bord_pol IS NOT NULL
          EXCEPT SELECT strip_accents(lower(rtrim(label, ' '))) FROM bords_politiques)
    UNION ALL
    SELECT 'candidats', (SELECT count(*) FROM candidats), count(*) FROM ${load_new_candidates}
    UNION ALL
    SELECT 'scrutins', (SELECT count(*) FROM scrutins), count(*)
    FROM (SELECT annee, tour FROM cleaned EXCEPT SELECT annee, tour FROM elections)
    UNION ALL
    SELECT 'circonscriptions', (SELECT count(*) FROM circonscriptions), count(*)
    FROM (SELECT district_code FROM cleaned EXCEPT SELECT code FROM circonscriptions)
    UNION ALL
    SELECT 'scrutins_circonscriptions', (SELECT count(*) FROM scrutins_circonscriptions), count(*)
    FROM (SELECT annee, tour, district_code FROM cleaned
          EXCEPT
          SELECT annee, tour, code
          FROM scrutins_circonscriptions
          JOIN elections ON elections.id = id_scrutin
          JOIN circonscriptions ON circonscriptions.id = id_circonscription)
    UNION ALL
    SELECT 'votes', (SELECT count(*) FROM votes), count(*) FROM ${ingest_municipal}
)
SELECT table_name, rows_before, rows_before + added AS rows_after, rows_after AS rows_after_repeat
FROM growth
