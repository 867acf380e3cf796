SELECT file_path, candidate, nom, prenom, bord_pol, annee, tour, num_circ,
       nb_inscr, nb_votant, nb_exprim, nb_bl_nul, coalesce(sum(votes), 0)::BIGINT AS nb_voix
FROM ${named_cells}
JOIN ${municipal_file_counts} USING (file_path, annee, tour, num_circ)
JOIN ${described_candidates} USING (candidate)
GROUP BY ALL
