WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY annee, tour
        ORDER BY libelle_circonscription, code_departement, libelle_departement,
            code_circonscription,
            nom1 NULLS FIRST, prenom1, nom2 NULLS FIRST, prenom2, nom3 NULLS FIRST, prenom3,
            nom4 NULLS FIRST, prenom4, nom5 NULLS FIRST, prenom5, nom6 NULLS FIRST, prenom6,
            nom7 NULLS FIRST, prenom7, nom8 NULLS FIRST, prenom8, nom9 NULLS FIRST, prenom9,
            nom10 NULLS FIRST, prenom10, nom11 NULLS FIRST, prenom11, nom12 NULLS FIRST, prenom12
    ) - 1 AS row_index
    FROM ${line_up_sums}
    WHERE libelle_departement ILIKE '%paris%'
)
SELECT annee, tour, row_index, entry.slot, libelle_circonscription, code_departement,
       libelle_departement, code_circonscription,
       coalesce(fix.corrected_nom, entry.nom) AS nom, entry.prenom, listed.party AS bord,
       coalesce(sum(entry.voix), 0)::BIGINT AS voix,
       inscrits, abstentions, votants, exprimes, blancs_nuls
FROM (SELECT * EXCLUDE (entries), unnest(entries) AS entry FROM numbered)
LEFT JOIN surname_rules fix ON fix.nom = entry.nom
LEFT JOIN surname_rules listed ON listed.nom = coalesce(fix.corrected_nom, entry.nom)
GROUP BY ALL
