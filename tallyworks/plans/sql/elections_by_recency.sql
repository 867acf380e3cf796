-- Each election that has results; `recency` is 1 for the latest of its type.
SELECT *, row_number() OVER (PARTITION BY election_type ORDER BY election_year DESC) AS recency
FROM (SELECT DISTINCT election_type, election_year FROM ${flat_vote_view})
