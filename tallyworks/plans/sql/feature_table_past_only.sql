WITH targets AS (
    SELECT recency - 1 AS role, election_type, election_year
    FROM ${elections_by_recency}
    WHERE election_type = 'Municipales' AND recency <= 2
), roles AS (
    SELECT * FROM targets
    UNION ALL
    SELECT 4 - row_number() OVER (ORDER BY recency) AS role, election_type, election_year
    FROM ${elections_by_recency}
    WHERE election_type = 'Presidentielle'
      AND election_year < (SELECT max(election_year) FROM targets)
    QUALIFY role >= 2
)
SELECT * FROM ${role_features}
