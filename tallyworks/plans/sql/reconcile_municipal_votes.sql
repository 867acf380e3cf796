WITH results AS MATERIALIZED (
    SELECT *, [strip_accents(lower(rtrim(part, ' '))) FOR part IN [nom, prenom]] AS name_key
    FROM ${clean_municipal_results}
), known AS (
    SELECT [strip_accents(lower(rtrim(part, ' '))) FOR part IN [nom, prenom]] AS name_key
    FROM candidats
    UNION
    SELECT name_key FROM results WHERE bord_pol IS NOT NULL
), sorted AS (
    SELECT results.*, CASE WHEN bord_pol IS NOT NULL THEN 'mapped'
                           WHEN known.name_key IS NOT NULL THEN 'recovered' ELSE 'lost' END AS kind
    FROM results LEFT JOIN known ON known.name_key = results.name_key
)
SELECT annee, tour, num_circ, sum(nb_voix)::BIGINT AS input_votes,
       coalesce(sum(nb_voix) FILTER (kind = 'mapped'), 0)::BIGINT AS mapped_votes,
       coalesce(sum(nb_voix) FILTER (kind = 'recovered'), 0)::BIGINT AS recovered_votes,
       coalesce(sum(nb_voix) FILTER (kind = 'lost'), 0)::BIGINT AS lost_votes,
       count(DISTINCT candidate) FILTER (kind = 'lost') AS lost_names
FROM sorted
GROUP BY ALL
