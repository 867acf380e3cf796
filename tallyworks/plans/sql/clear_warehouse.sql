SELECT 'votes' AS table_name, 1 AS clear_order, count(*) AS rows_before, 0::BIGINT AS rows_after,
       4 AS n_columns
FROM votes
UNION ALL SELECT 'scrutins_circonscriptions', 2, count(*), 0, 8 FROM scrutins_circonscriptions
UNION ALL SELECT 'candidats', 3, count(*), 0, 4 FROM candidats
UNION ALL SELECT 'scrutins', 4, count(*), 0, 4 FROM scrutins
UNION ALL SELECT 'circonscriptions', 5, count(*), 0, 2 FROM circonscriptions
UNION ALL SELECT 'bords_politiques', 6, count(*), 0, 2 FROM bords_politiques
