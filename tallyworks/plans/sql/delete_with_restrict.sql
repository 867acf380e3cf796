SELECT *, CASE WHEN n_references > 0 THEN 'refused' ELSE 'deleted' END AS outcome
FROM (
    SELECT 'bords_politiques' AS table_name, id,
           (SELECT count(*) FROM candidats WHERE id_bord_politique = p.id) AS n_references
    FROM bords_politiques p
    UNION ALL
    SELECT 'scrutins', id, (SELECT count(*) FROM scrutins_circonscriptions WHERE id_scrutin = e.id)
    FROM scrutins e
    UNION ALL
    SELECT 'circonscriptions', id,
           (SELECT count(*) FROM scrutins_circonscriptions WHERE id_circonscription = d.id)
    FROM circonscriptions d
)
