WITH tallies AS (
    SELECT annee, tour, code_circonscription, party_label, sum(votes)::BIGINT AS votes
    FROM ${latest_party_votes}
    GROUP BY ALL
), sizes AS (
    SELECT annee, tour, code_circonscription, count(*) AS n_stations
    FROM ${latest_district_reports}
    GROUP BY ALL
)
SELECT annee, tour, code_circonscription, n_stations,
       first(party_label ORDER BY votes DESC, party_label) AS leader,
       max(votes) AS leader_votes, sum(votes)::BIGINT AS total_votes
FROM tallies JOIN sizes USING (annee, tour, code_circonscription)
GROUP BY ALL
