-- The party results of the last round that each district held in each election.
SELECT * FROM ${party_results}
QUALIFY election_round = max(election_round) OVER (
    PARTITION BY election_type, election_year, district_code)
