-- The facts that the relation `municipal` adds to the stored warehouse, if its turnout table is
-- the relation `kept_turnout`. The including query defines both.
WITH input AS MATERIALIZED (
    SELECT *, [strip_accents(lower(rtrim(part, ' '))) FOR part IN [nom, prenom]] AS name_key
    FROM municipal
), people AS (
    SELECT name_key, id, nom, prenom
    FROM (
        SELECT *, [strip_accents(lower(rtrim(part, ' '))) FOR part IN [nom, prenom]] AS name_key
        FROM candidats
        UNION ALL BY NAME
        SELECT * FROM input WHERE bord_pol IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY id NULLS LAST, position) = 1
), turnout AS (
    SELECT id, annee, tour, district_code, inscrits, abstentions, votants, exprimes, blancs_nuls
    FROM (
        SELECT t.*, annee, tour, code AS district_code
        FROM kept_turnout t
        JOIN scrutins e ON e.id = t.id_scrutin
        JOIN circonscriptions d ON d.id = t.id_circonscription
        WHERE strip_accents(lower(rtrim(e.type, ' '))) = 'municipales'
        UNION ALL BY NAME
        SELECT * FROM input
    )
    QUALIFY row_number() OVER (
        PARTITION BY annee, tour, district_code ORDER BY id NULLS LAST, position) = 1
), facts AS (
    SELECT annee, tour, district_code, name_key, sum(voix)::BIGINT AS voix FROM input GROUP BY ALL
)
SELECT annee, tour, district_code, nom, prenom, voix,
       inscrits, abstentions, votants, exprimes, blancs_nuls
FROM facts
JOIN people USING (name_key)
JOIN turnout USING (annee, tour, district_code)
WHERE NOT EXISTS (
    SELECT 1 FROM votes WHERE id_candidat = people.id AND id_scrutin_circonscription = turnout.id)
