SELECT *,
       CASE WHEN exprimes > 0 THEN votes / exprimes ELSE 0 END AS vote_share,
       CASE WHEN inscrits > 0 THEN votants / inscrits ELSE 0 END AS turnout
FROM (
    SELECT election_type, election_year, election_round, district_code, party_label,
           sum(votes)::BIGINT AS votes,
           max(inscrits) AS inscrits, max(votants) AS votants, max(exprimes) AS exprimes
    FROM ${flat_vote_view}
    GROUP BY ALL
)
