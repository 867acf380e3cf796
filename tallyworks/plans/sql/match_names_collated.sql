SELECT line_no, name, count(id) AS n_matches, min(id) AS id_candidat,
       coalesce(bool_or(stored_name = name), false) AS same_spelling
FROM ${roster_names}
LEFT JOIN ${stored_full_names} ON strip_accents(lower(stored_name)) = strip_accents(lower(name))
GROUP BY line_no, name
