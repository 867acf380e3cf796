-- Presidential station rows, with their used slots gathered in the list `slots`.
SELECT *,
       list_filter([
           {slot: 1, nom: nom, prenom: prenom, voix: voix, pct: pct_voix_ins},
           {slot: 2, nom: nom2, prenom: prenom2, voix: voix2, pct: pct_voix_ins2},
           {slot: 3, nom: nom3, prenom: prenom3, voix: voix3, pct: pct_voix_ins3},
           {slot: 4, nom: nom4, prenom: prenom4, voix: voix4, pct: pct_voix_ins4},
           {slot: 5, nom: nom5, prenom: prenom5, voix: voix5, pct: pct_voix_ins5},
           {slot: 6, nom: nom6, prenom: prenom6, voix: voix6, pct: pct_voix_ins6},
           {slot: 7, nom: nom7, prenom: prenom7, voix: voix7, pct: pct_voix_ins7},
           {slot: 8, nom: nom8, prenom: prenom8, voix: voix8, pct: pct_voix_ins8},
           {slot: 9, nom: nom9, prenom: prenom9, voix: voix9, pct: pct_voix_ins9},
           {slot: 10, nom: nom10, prenom: prenom10, voix: voix10, pct: pct_voix_ins10},
           {slot: 11, nom: nom11, prenom: prenom11, voix: voix11, pct: pct_voix_ins11},
           {slot: 12, nom: nom12, prenom: prenom12, voix: voix12, pct: pct_voix_ins12}
       ], lambda s: s.nom IS NOT NULL OR s.prenom IS NOT NULL OR s.voix IS NOT NULL) AS slots,
       CASE WHEN length(regexp_extract(libelle_circonscription, '^[0-9]+')) BETWEEN 1 AND 18
            THEN TRY_CAST(regexp_extract(libelle_circonscription, '^[0-9]+') AS BIGINT)
       END AS district_code
FROM presidential_stations
