-- The four counts of each district within each file.
SELECT file_path, annee, tour, num_circ,
       coalesce(sum(nb_inscr), 0)::BIGINT AS nb_inscr,
       coalesce(sum(nb_votant), 0)::BIGINT AS nb_votant,
       coalesce(sum(nb_exprim), 0)::BIGINT AS nb_exprim,
       sum(coalesce(nb_blanc + nb_nul, nb_bl_nul, 0))::BIGINT AS nb_bl_nul
FROM municipal_stations
WHERE annee IS NOT NULL AND tour IS NOT NULL AND num_circ IS NOT NULL
GROUP BY ALL
