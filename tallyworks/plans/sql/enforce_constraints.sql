WITH parties AS (
    SELECT id, CASE WHEN length(label) > 100 THEN 'too_long' END AS fault,
           min(id) OVER (PARTITION BY fault, strip_accents(lower(rtrim(label, ' ')))) AS lowest
    FROM bords_politiques
), districts AS (
    SELECT id, NULL AS fault, id AS lowest FROM circonscriptions
), elections AS (
    SELECT id, CASE WHEN length(type) > 100 THEN 'too_long' END AS fault, id AS lowest FROM scrutins
), people AS (
    SELECT id, fault,
           min(id) OVER (PARTITION BY fault, strip_accents(lower(rtrim(nom, ' '))),
                                      strip_accents(lower(rtrim(prenom, ' ')))) AS lowest
    FROM (
        SELECT *, CASE WHEN length(nom) > 100 OR length(prenom) > 100 THEN 'too_long'
                       WHEN id_bord_politique NOT IN (SELECT id FROM parties WHERE fault IS NULL)
                       THEN 'orphan' END AS fault
        FROM candidats
    )
), turnout AS (
    SELECT id,
           CASE WHEN id_scrutin NOT IN (SELECT id FROM elections WHERE fault IS NULL)
                  OR id_circonscription NOT IN (SELECT id FROM districts)
                THEN 'orphan' END AS fault,
           min(id) OVER (PARTITION BY id_scrutin, id_circonscription) AS lowest
    FROM scrutins_circonscriptions
), facts AS (
    SELECT id,
           CASE WHEN id_candidat NOT IN (SELECT id FROM people WHERE fault IS NULL)
                  OR id_scrutin_circonscription NOT IN (SELECT id FROM turnout WHERE fault IS NULL)
                THEN 'orphan' END AS fault,
           id AS lowest
    FROM votes
)
SELECT table_name, id,
       coalesce(fault, CASE WHEN id = lowest THEN 'kept' ELSE 'merged' END) AS outcome,
       CASE WHEN fault IS NULL THEN lowest END AS kept_id
FROM (
    SELECT 'bords_politiques' AS table_name, * FROM parties
    UNION ALL SELECT 'circonscriptions', * FROM districts
    UNION ALL SELECT 'scrutins', * FROM elections
    UNION ALL SELECT 'candidats', * FROM people
    UNION ALL SELECT 'scrutins_circonscriptions', * FROM turnout
    UNION ALL SELECT 'votes', * FROM facts
)
