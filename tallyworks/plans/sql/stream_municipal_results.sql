SELECT annee, tour, num_circ, candidate, nom, prenom, bord_pol,
       count(DISTINCT (file_path, row_no)) AS n_stations, coalesce(sum(votes), 0)::BIGINT AS nb_voix
FROM ${named_cells} JOIN ${described_candidates} USING (candidate)
WHERE copy_no = 1 AND annee IS NOT NULL AND tour IS NOT NULL AND num_circ IS NOT NULL
GROUP BY ALL
