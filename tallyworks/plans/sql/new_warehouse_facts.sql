-- The vote facts that a new warehouse gets from the relations `presidential` and `municipal`,
-- which the including query defines.
WITH input AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY election_type DESC, position) AS load_order,
           [strip_accents(lower(rtrim(part, ' '))) FOR part IN [nom, prenom]] AS name_key,
           strip_accents(lower(rtrim(bord_pol, ' '))) AS party_key
    FROM (
        SELECT *, 'Presidentielle' AS election_type,
               row_number() OVER (ORDER BY annee DESC, tour, nom, prenom) AS position
        FROM presidential
        UNION ALL BY NAME
        SELECT * FROM municipal
    )
), seeded AS (
    SELECT unnest(['EXG', 'RG', 'COM', 'G', 'CG', 'C', 'EXD', 'RD', 'SOU', 'D', 'CD']) AS label
), parties AS (
    SELECT party_key, coalesce(min(label), min(bord_pol)) AS party_label
    FROM input LEFT JOIN seeded ON lower(label) = party_key
    GROUP BY party_key
), people AS (
    SELECT name_key, nom, prenom, party_label
    FROM input JOIN parties USING (party_key)
    QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY load_order) = 1
), turnout AS (
    SELECT election_type, annee, tour, district_code,
           inscrits, abstentions, votants, exprimes, blancs_nuls
    FROM input
    QUALIFY row_number() OVER (
        PARTITION BY election_type, annee, tour, district_code ORDER BY load_order) = 1
), facts AS (
    SELECT election_type, annee, tour, district_code, name_key, sum(voix)::BIGINT AS voix
    FROM input
    GROUP BY ALL
)
SELECT election_type, annee, tour, district_code, nom, prenom, party_label, voix,
       inscrits, abstentions, votants, exprimes, blancs_nuls
FROM facts
JOIN people USING (name_key)
JOIN turnout USING (election_type, annee, tour, district_code)
