-- Complete stations summed per round, place and slot names; one row per such sum.
SELECT annee, tour, libelle_circonscription, code_departement, libelle_departement,
       code_circonscription,
       nom AS nom1, prenom AS prenom1, nom2, prenom2, nom3, prenom3, nom4, prenom4, nom5, prenom5,
       nom6, prenom6, nom7, prenom7, nom8, prenom8, nom9, prenom9, nom10, prenom10,
       nom11, prenom11, nom12, prenom12,
       flatten(list(slots)) AS entries,
       coalesce(sum(inscrits), 0)::BIGINT AS inscrits,
       coalesce(sum(abstentions), 0)::BIGINT AS abstentions,
       coalesce(sum(votants), 0)::BIGINT AS votants,
       coalesce(sum(exprimes), 0)::BIGINT AS exprimes,
       (coalesce(sum(blancs), 0) + coalesce(sum(nuls), 0))::BIGINT AS blancs_nuls
FROM ${complete_stations}
GROUP BY ALL
