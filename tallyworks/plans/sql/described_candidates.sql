-- Each municipal candidate with split names and party.
WITH split AS (
    SELECT candidate,
           regexp_extract_all(candidate, '[^\t-\r\x{85}\p{Z}]+') AS words,
           list_filter(words, lambda w: regexp_matches(w, '\p{Lu}')
                                        AND NOT regexp_matches(w, '\p{Ll}')) AS capitals,
           coalesce(array_to_string(capitals, ' '), '') AS family,
           coalesce(array_to_string([w FOR w IN words IF w NOT IN capitals], ' '), '') AS prenom
    FROM (SELECT DISTINCT candidate FROM ${named_cells})
)
SELECT candidate, coalesce(fix.corrected_nom, family) AS nom, prenom, party_lookup.party AS bord_pol
FROM split
LEFT JOIN party_lookup ON full_name = candidate
LEFT JOIN surname_rules fix ON fix.nom = family
