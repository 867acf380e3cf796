WITH shares AS MATERIALIZED (
    SELECT * FROM ${party_results} WHERE election_round = 1
), steps AS (
    SELECT *, lag(election_year) OVER (PARTITION BY election_type ORDER BY election_year)
                  AS previous_year
    FROM (SELECT DISTINCT election_type, election_year FROM shares)
), later AS (
    SELECT steps.*, district_code, party_label, vote_share AS later_share
    FROM steps JOIN shares USING (election_type, election_year)
), earlier AS (
    SELECT steps.*, district_code, party_label, vote_share AS earlier_share
    FROM steps JOIN shares
        ON shares.election_type = steps.election_type AND shares.election_year = previous_year
)
SELECT election_type, election_year, district_code, party_label, previous_year,
       coalesce(later_share, 0) AS vote_share, coalesce(earlier_share, 0) AS previous_share,
       vote_share - previous_share AS swing,
       CASE WHEN earlier_share IS NULL THEN 'new' WHEN later_share IS NULL THEN 'gone'
            ELSE 'both' END AS presence
FROM (SELECT * FROM later SEMI JOIN earlier USING (election_type, election_year, district_code))
FULL JOIN (SELECT * FROM earlier
           SEMI JOIN later USING (election_type, election_year, district_code))
    USING (election_type, election_year, previous_year, district_code, party_label)
