SELECT label AS bord_politique, tour, annee, type, code AS code_circo, voix,
       abstentions, votants, exprimes, blancs_nuls, inscrits
FROM ${joined_warehouse}
