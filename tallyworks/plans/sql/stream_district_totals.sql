SELECT annee, tour, code_circonscription, count(*) AS n_lines,
       coalesce(sum(inscrits), 0)::BIGINT AS inscrits,
       coalesce(sum(abstentions), 0)::BIGINT AS abstentions,
       coalesce(sum(votants), 0)::BIGINT AS votants,
       coalesce(sum(exprimes), 0)::BIGINT AS exprimes,
       (coalesce(sum(blancs), 0) + coalesce(sum(nuls), 0))::BIGINT AS blancs_nuls,
       CASE WHEN sum(inscrits) > 0 THEN coalesce(sum(votants), 0) / sum(inscrits) ELSE 0 END
           AS turnout,
       make_timestamp(epoch_us(max(received_at))) AS last_received_at
FROM ${distinct_lines}
WHERE code_circonscription IS NOT NULL
GROUP BY annee, tour, code_circonscription
