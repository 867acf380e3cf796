SELECT nom, count(*) AS n_results, sum(voix)::BIGINT AS voix
FROM ${clean_presidential_results}
WHERE bord_pol IS NULL
GROUP BY nom
