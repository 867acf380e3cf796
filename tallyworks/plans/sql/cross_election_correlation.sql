WITH latest AS MATERIALIZED (
    SELECT * FROM ${party_results}
    WHERE election_round = 1
    QUALIFY election_year = max(election_year) OVER (PARTITION BY election_type)
)
SELECT m.party_label AS municipal_party, p.party_label AS presidential_party,
       count(*) AS n_districts,
       CASE WHEN count(DISTINCT m.vote_share) > 1 AND count(DISTINCT p.vote_share) > 1
            THEN corr(m.vote_share, p.vote_share) END AS correlation
FROM latest m JOIN latest p USING (district_code)
WHERE m.election_type = 'Municipales' AND p.election_type = 'Presidentielle'
GROUP BY m.party_label, p.party_label
