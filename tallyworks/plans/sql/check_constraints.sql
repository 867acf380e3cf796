-- Ids are taken to be unique and no column null; the unit tests cover those two rules.
SELECT 'candidats' AS table_name, id, 'foreign_key' AS rule, 'id_bord_politique' AS column_name
FROM candidats WHERE id_bord_politique NOT IN (SELECT id FROM bords_politiques)
UNION ALL
SELECT 'scrutins_circonscriptions', id, 'foreign_key', 'id_scrutin'
FROM scrutins_circonscriptions WHERE id_scrutin NOT IN (SELECT id FROM scrutins)
UNION ALL
SELECT 'scrutins_circonscriptions', id, 'foreign_key', 'id_circonscription'
FROM scrutins_circonscriptions WHERE id_circonscription NOT IN (SELECT id FROM circonscriptions)
UNION ALL
SELECT 'votes', id, 'foreign_key', 'id_candidat'
FROM votes WHERE id_candidat NOT IN (SELECT id FROM candidats)
UNION ALL
SELECT 'votes', id, 'foreign_key', 'id_scrutin_circonscription'
FROM votes WHERE id_scrutin_circonscription NOT IN (SELECT id FROM scrutins_circonscriptions)
UNION ALL
SELECT 'scrutins', id, 'length', 'type' FROM scrutins WHERE length(type) > 100
UNION ALL
SELECT 'bords_politiques', id, 'length', 'label' FROM bords_politiques WHERE length(label) > 100
UNION ALL
SELECT 'candidats', id, 'length', 'nom' FROM candidats WHERE length(nom) > 100
UNION ALL
SELECT 'candidats', id, 'length', 'prenom' FROM candidats WHERE length(prenom) > 100
UNION ALL
SELECT 'bords_politiques', id, 'unique', 'label' FROM bords_politiques
QUALIFY count(*) OVER (PARTITION BY strip_accents(lower(rtrim(label, ' ')))) > 1
UNION ALL
SELECT 'candidats', id, 'unique', 'nom,prenom' FROM candidats
QUALIFY count(*) OVER (PARTITION BY strip_accents(lower(rtrim(nom, ' '))),
                                    strip_accents(lower(rtrim(prenom, ' ')))) > 1
UNION ALL
SELECT 'scrutins_circonscriptions', id, 'unique', 'id_scrutin,id_circonscription'
FROM scrutins_circonscriptions
QUALIFY count(*) OVER (PARTITION BY id_scrutin, id_circonscription) > 1
