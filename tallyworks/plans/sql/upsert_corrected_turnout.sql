WITH fresh AS (
    SELECT annee, tour, code_circonscription AS district_code,
           coalesce(sum(inscrits), 0)::BIGINT AS inscrits,
           coalesce(sum(abstentions), 0)::BIGINT AS abstentions,
           coalesce(sum(votants), 0)::BIGINT AS votants,
           coalesce(sum(exprimes), 0)::BIGINT AS exprimes,
           (coalesce(sum(blancs), 0) + coalesce(sum(nuls), 0))::BIGINT AS blancs_nuls
    FROM ${latest_district_reports}
    GROUP BY annee, tour, code_circonscription
), stored AS (
    SELECT * FROM ${stored_presidential_turnout}
    QUALIFY id = min(id) OVER (PARTITION BY annee, tour, district_code)
)
SELECT annee, tour, district_code,
       CASE WHEN s.id IS NULL THEN 'inserted'
            WHEN (s.inscrits, s.abstentions, s.votants, s.exprimes, s.blancs_nuls)
               = (f.inscrits, f.abstentions, f.votants, f.exprimes, f.blancs_nuls) THEN 'unchanged'
            ELSE 'updated' END AS action,
       s.votants AS old_votants, f.inscrits, f.abstentions, f.votants, f.exprimes, f.blancs_nuls
FROM fresh f LEFT JOIN stored s USING (annee, tour, district_code)
