SELECT election_type, election_year, district_code, election_round AS final_round,
       party_label AS winner_party, votes, vote_share, turnout,
       count(*) OVER (PARTITION BY election_type, election_year, district_code, vote_share) > 1
           AS tied
FROM ${final_round_results}
QUALIFY row_number() OVER (
    PARTITION BY election_type, election_year, district_code
    ORDER BY vote_share DESC, party_label) = 1
