SELECT *
FROM (
    SELECT t.id, id_scrutin, id_circonscription, count(v.id) AS n_facts,
           any_value(inscrits - abstentions - votants) AS register_gap,
           any_value(votants - exprimes - blancs_nuls) AS ballot_gap,
           (any_value(exprimes) - coalesce(sum(voix), 0))::BIGINT AS vote_gap
    FROM scrutins_circonscriptions t LEFT JOIN votes v ON id_scrutin_circonscription = t.id
    GROUP BY t.id, id_scrutin, id_circonscription
)
WHERE (register_gap, ballot_gap, vote_gap) <> (0, 0, 0)
