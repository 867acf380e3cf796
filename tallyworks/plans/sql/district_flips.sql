WITH winners AS MATERIALIZED (
    SELECT *, dense_rank() OVER (PARTITION BY election_type ORDER BY election_year) AS step
    FROM ${district_winners}
), moves AS (
    SELECT later.election_type, later.election_year, earlier.winner_party AS from_party,
           later.winner_party AS to_party, earlier.election_year AS previous_year,
           count(*) AS n_districts
    FROM winners later JOIN winners earlier USING (election_type, district_code)
    WHERE later.step = earlier.step + 1
    GROUP BY ALL
)
SELECT *, n_districts / sum(n_districts) OVER (
    PARTITION BY election_type, election_year, from_party) AS fraction
FROM moves
