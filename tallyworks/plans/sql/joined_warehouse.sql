-- Every vote whose references all hold.
SELECT fact.id AS vote_id, voix, nom, prenom, label, type, annee, tour, code,
       inscrits, abstentions, votants, exprimes, blancs_nuls
FROM votes fact
JOIN scrutins_circonscriptions turnout ON fact.id_scrutin_circonscription = turnout.id
JOIN scrutins election ON turnout.id_scrutin = election.id
JOIN circonscriptions district ON turnout.id_circonscription = district.id
JOIN candidats person ON fact.id_candidat = person.id
JOIN bords_politiques party ON person.id_bord_politique = party.id
