WITH facts AS (
    SELECT true AS is_fresh, 0 AS vote_id, * FROM ${ingest_all}
    UNION ALL
    SELECT false, vote_id, type, annee, tour, code, nom, prenom, label, voix,
           inscrits, abstentions, votants, exprimes, blancs_nuls
    FROM ${joined_warehouse}
), compared AS (
    SELECT first(election_type ORDER BY is_fresh DESC, vote_id) AS election_type,
           annee, tour, district_code,
           first(nom ORDER BY is_fresh DESC, vote_id) AS nom,
           first(prenom ORDER BY is_fresh DESC, vote_id) AS prenom,
           CASE WHEN bool_and(is_fresh) THEN 'fresh_only'
                WHEN bool_or(is_fresh) THEN 'both' ELSE 'stored_only' END AS presence,
           count(*) FILTER (NOT is_fresh) AS n_stored,
           sum(voix) FILTER (NOT is_fresh)::BIGINT AS stored_voix,
           sum(voix) FILTER (is_fresh)::BIGINT AS fresh_voix,
           count(DISTINCT strip_accents(lower(rtrim(party_label, ' ')))) AS n_parties,
           count(DISTINCT (inscrits, abstentions, votants, exprimes, blancs_nuls)) AS n_counts
    FROM facts
    GROUP BY strip_accents(lower(rtrim(facts.election_type, ' '))), annee, tour, district_code,
             strip_accents(lower(rtrim(facts.nom, ' '))),
             strip_accents(lower(rtrim(facts.prenom, ' ')))
)
SELECT * EXCLUDE (n_parties, n_counts), stored_voix = fresh_voix AS same_voix,
       CASE WHEN presence = 'both' THEN n_parties = 1 END AS same_party,
       CASE WHEN presence = 'both' THEN n_counts = 1 END AS same_counts
FROM compared
