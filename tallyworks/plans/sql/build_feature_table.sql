WITH roles AS (
    SELECT CASE election_type WHEN 'Presidentielle' THEN recency - 1 ELSE 4 - recency END AS role,
           election_type, election_year
    FROM ${elections_by_recency}
    WHERE election_type IN ('Presidentielle', 'Municipales') AND recency <= 2
)
SELECT * FROM ${role_features}
