WITH races AS (
    SELECT election_type, election_year, district_code, election_round AS final_round,
           list(party_label ORDER BY votes DESC, party_label) AS parties,
           list(votes ORDER BY votes DESC) AS tallies
    FROM ${final_round_results}
    GROUP BY ALL
)
SELECT election_type, election_year,
       row_number() OVER (PARTITION BY election_type, election_year
                          ORDER BY tallies[1] - tallies[2], district_code)::INTEGER AS race_rank,
       district_code, final_round, parties[1] AS first_party, parties[2] AS second_party,
       tallies[1] AS first_votes, tallies[2] AS second_votes, tallies[1] - tallies[2] AS margin
FROM races
WHERE len(parties) > 1 AND tallies[1] > 0
QUALIFY race_rank <= 20
