-- For each simple rule and feature row, whether the party won and whether the rule says so.
WITH rules AS (
    SELECT *, unnest([
        {model: 'always_lost', election_type: NULL, recency: NULL},
        {model: 'previous_presidential', election_type: 'Presidentielle', recency: 2},
        {model: 'latest_municipal', election_type: 'Municipales', recency: 1}
    ], recursive := true)
    FROM ${build_feature_table}
), winners AS (
    SELECT * FROM ${district_winners}
    JOIN ${elections_by_recency} USING (election_type, election_year)
)
SELECT model, winning_party = 'Won' AS won, party_label IS NOT DISTINCT FROM winner_party AS guess
FROM rules LEFT JOIN winners USING (election_type, recency, district_code)
