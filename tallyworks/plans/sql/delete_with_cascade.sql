SELECT *
FROM votes
WHERE id_candidat NOT IN (
        SELECT id FROM candidats
        WHERE id_bord_politique IN (SELECT id FROM bords_politiques WHERE label = 'DIV'))
  AND id_scrutin_circonscription NOT IN (
        SELECT id FROM scrutins_circonscriptions
        WHERE id_scrutin IN (SELECT id FROM scrutins
                             WHERE annee = (SELECT min(annee) FROM scrutins)))
