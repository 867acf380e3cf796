WITH sums AS (
    SELECT annee, tour, num_circ AS district_code, sum(nb_inscr)::BIGINT AS inscrits,
           sum(nb_inscr - nb_votant)::BIGINT AS abstentions, sum(nb_votant)::BIGINT AS votants,
           sum(nb_exprim)::BIGINT AS exprimes, sum(nb_bl_nul)::BIGINT AS blancs_nuls
    FROM ${municipal_file_counts} SEMI JOIN ${named_cells} USING (file_path, annee, tour, num_circ)
    GROUP BY ALL
), municipal AS (
    SELECT election_type, nom, prenom, bord_pol, voix, position, sums.*
    FROM ${municipal_load_rows} JOIN sums USING (annee, tour, district_code)
), presidential AS ${clean_presidential_results}
SELECT * FROM ${new_warehouse_facts}
