WITH elections AS (
    SELECT annee, tour, list(id) AS election_ids FROM scrutins
    WHERE strip_accents(lower(rtrim(type, ' '))) = 'presidentielle'
    GROUP BY ALL
), districts AS (
    SELECT code AS district_code, list(id) AS district_ids FROM circonscriptions GROUP BY ALL
), turnout AS (
    SELECT id_scrutin, id_circonscription, list(id) AS turnout_ids
    FROM scrutins_circonscriptions
    GROUP BY ALL
), people AS (
    SELECT strip_accents(lower(rtrim(nom, ' '))) AS nom_key,
           strip_accents(lower(rtrim(prenom, ' '))) AS prenom_key, list(id) AS candidate_ids
    FROM candidats
    GROUP BY ALL
)
SELECT annee, tour, district_code, nom, prenom,
       CASE WHEN election_ids IS NULL THEN 'election_missing'
            WHEN len(election_ids) > 1 THEN 'election_ambiguous'
            WHEN district_ids IS NULL THEN 'district_missing'
            WHEN len(district_ids) > 1 THEN 'district_ambiguous'
            WHEN turnout_ids IS NULL THEN 'turnout_missing'
            WHEN len(turnout_ids) > 1 THEN 'turnout_ambiguous'
            WHEN candidate_ids IS NULL THEN 'candidate_missing'
            WHEN len(candidate_ids) > 1 THEN 'candidate_ambiguous'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN candidate_ids[1] END AS id_candidat,
       CASE WHEN status = 'ok' THEN turnout_ids[1] END AS id_scrutin_circonscription
FROM ${clean_presidential_results}
LEFT JOIN elections USING (annee, tour)
LEFT JOIN districts USING (district_code)
LEFT JOIN turnout ON id_scrutin = election_ids[1] AND id_circonscription = district_ids[1]
LEFT JOIN people ON nom_key = strip_accents(lower(rtrim(nom, ' ')))
                AND prenom_key = strip_accents(lower(rtrim(prenom, ' ')))
