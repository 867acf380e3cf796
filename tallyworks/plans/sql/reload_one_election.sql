WITH municipal AS (SELECT * FROM ${municipal_load_rows} WHERE annee = 2020),
     kept_turnout AS (
         SELECT * FROM scrutins_circonscriptions
         WHERE id_scrutin NOT IN (
             SELECT id FROM scrutins
             WHERE annee = 2020 AND strip_accents(lower(rtrim(type, ' '))) = 'municipales'))
SELECT * EXCLUDE (annee) FROM ${added_municipal_facts}
