SELECT v.id, c.new_id AS id_candidat, t.new_id AS id_scrutin_circonscription, voix
FROM votes v
JOIN (SELECT id, row_number() OVER (ORDER BY id) AS new_id FROM candidats) c
    ON c.id = v.id_candidat
JOIN (SELECT id, row_number() OVER (ORDER BY id) AS new_id FROM scrutins_circonscriptions) t
    ON t.id = v.id_scrutin_circonscription
