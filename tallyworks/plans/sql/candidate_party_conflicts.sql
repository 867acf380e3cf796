SELECT c.id AS id_candidat, full_name, label AS stored_party, party AS lookup_party
FROM ${stored_full_names} c
JOIN party_lookup
    ON strip_accents(lower(rtrim(full_name, ' '))) = strip_accents(lower(rtrim(stored_name, ' ')))
LEFT JOIN bords_politiques p ON p.id = id_bord_politique
WHERE strip_accents(lower(rtrim(label, ' ')))
      IS DISTINCT FROM strip_accents(lower(rtrim(party, ' ')))
