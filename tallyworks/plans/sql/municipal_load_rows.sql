-- Municipal results under the warehouse's column names, numbered in load order.
SELECT 'Municipales' AS election_type, annee, tour, num_circ AS district_code,
       nom, prenom, bord_pol,
       nb_voix AS voix, nb_inscr AS inscrits, nb_inscr - nb_votant AS abstentions,
       nb_votant AS votants, nb_exprim AS exprimes, nb_bl_nul AS blancs_nuls,
       row_number() OVER (ORDER BY file_path, candidate) AS position
FROM ${clean_municipal_results}
