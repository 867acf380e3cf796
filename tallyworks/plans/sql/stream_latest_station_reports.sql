SELECT annee, tour, code_departement, code_commune, code_bureau, line_id,
       make_timestamp(epoch_us(received_at)) AS received_at, code_circonscription,
       inscrits, abstentions, votants, blancs, nuls, exprimes
FROM presidential_stations
WHERE code_departement IS NOT NULL AND code_commune IS NOT NULL AND code_bureau IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY annee, tour, code_departement, code_commune, code_bureau
    ORDER BY received_at DESC, line_id DESC) = 1
