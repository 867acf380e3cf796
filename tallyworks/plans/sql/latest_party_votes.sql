-- The votes in each station's latest report, one row per slot, with their party.
SELECT annee, tour, code_departement, code_circonscription, entry.voix AS votes,
       coalesce(listed.party, 'Unknown') AS party_label
FROM (SELECT annee, tour, code_departement, code_circonscription, unnest(slots) AS entry
      FROM ${latest_district_reports})
LEFT JOIN surname_rules fix ON fix.nom = entry.nom
LEFT JOIN surname_rules listed ON listed.nom = coalesce(fix.corrected_nom, entry.nom)
WHERE entry.voix IS NOT NULL
