-- The feature table for the relation `roles` (role, election_type, election_year), which the
-- including query defines. Role 0 is the target; 1 to 3 are the feature elections in column order.
WITH results AS MATERIALIZED (
    SELECT *, role * 10 + election_round AS slot
    FROM ${party_results} JOIN roles USING (election_type, election_year)
), winners AS (
    SELECT district_code, winner_party
    FROM ${district_winners} JOIN roles USING (election_type, election_year)
    WHERE role = 0
), shares AS (
    SELECT district_code, party_label, map(list(slot), list(vote_share)) AS s
    FROM results
    GROUP BY ALL
    HAVING min(role) = 0
), turnouts AS (
    SELECT district_code, map(list(slot), list(turnout)) AS t
    FROM (SELECT district_code, slot, arg_min(turnout, party_label) AS turnout
          FROM results
          GROUP BY ALL)
    GROUP BY ALL
)
SELECT district_code, party_label,
       CASE WHEN party_label = winner_party THEN 'Won' ELSE 'Lost' END AS winning_party,
       coalesce(s[11], 0) AS target_share_year_1_tour_1,
       coalesce(t[11], 0) AS target_turnout_year_1_tour_1,
       coalesce(s[12], 0) AS target_share_year_1_tour_2,
       coalesce(t[12], 0) AS target_turnout_year_1_tour_2,
       coalesce(s[21], 0) AS secondary_share_year_1_tour_1,
       coalesce(t[21], 0) AS secondary_turnout_year_1_tour_1,
       coalesce(s[22], 0) AS secondary_share_year_1_tour_2,
       coalesce(t[22], 0) AS secondary_turnout_year_1_tour_2,
       coalesce(s[31], 0) AS secondary_share_year_2_tour_1,
       coalesce(t[31], 0) AS secondary_turnout_year_2_tour_1,
       coalesce(s[32], 0) AS secondary_share_year_2_tour_2,
       coalesce(t[32], 0) AS secondary_turnout_year_2_tour_2
FROM shares JOIN turnouts USING (district_code) JOIN winners USING (district_code)
