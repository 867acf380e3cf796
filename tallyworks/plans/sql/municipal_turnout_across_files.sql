SELECT annee, tour, num_circ, count(*) AS n_files, min(file_path) AS first_file,
       first(nb_inscr ORDER BY file_path) AS first_inscrits,
       first(nb_exprim ORDER BY file_path) AS first_exprimes,
       sum(nb_inscr)::BIGINT AS inscrits, sum(nb_inscr - nb_votant)::BIGINT AS abstentions,
       sum(nb_votant)::BIGINT AS votants, sum(nb_exprim)::BIGINT AS exprimes,
       sum(nb_bl_nul)::BIGINT AS blancs_nuls,
       CASE WHEN inscrits > 0 THEN votants / inscrits ELSE 0 END AS turnout
FROM ${municipal_file_counts}
GROUP BY annee, tour, num_circ
