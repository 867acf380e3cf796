-- District results of the relation `stations`, which the including query defines.
WITH counts AS (
    SELECT annee, tour, district_code,
           coalesce(sum(inscrits), 0)::BIGINT AS inscrits,
           coalesce(sum(abstentions), 0)::BIGINT AS abstentions,
           coalesce(sum(votants), 0)::BIGINT AS votants,
           coalesce(sum(exprimes), 0)::BIGINT AS exprimes,
           (coalesce(sum(blancs), 0) + coalesce(sum(nuls), 0))::BIGINT AS blancs_nuls
    FROM stations
    GROUP BY ALL
), candidates AS (
    SELECT annee, tour, district_code, coalesce(fix.corrected_nom, entry.nom) AS nom, entry.prenom,
           listed.party AS bord_pol, coalesce(sum(entry.voix), 0)::BIGINT AS voix
    FROM (SELECT annee, tour, district_code, unnest(slots) AS entry FROM stations)
    LEFT JOIN surname_rules fix ON fix.nom = entry.nom
    LEFT JOIN surname_rules listed ON listed.nom = coalesce(fix.corrected_nom, entry.nom)
    GROUP BY ALL
)
SELECT * FROM candidates JOIN counts USING (annee, tour, district_code)
