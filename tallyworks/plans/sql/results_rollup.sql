WITH sums AS (
    SELECT annee, tour,
           CASE grouping(code_departement, code_circonscription)
               WHEN 0 THEN 'district' WHEN 1 THEN 'department' ELSE 'nation' END AS area_level,
           coalesce(code_departement || '/' || code_circonscription, code_departement, 'all')
               AS area,
           party_label, sum(votes)::BIGINT AS votes
    FROM ${latest_party_votes}
    GROUP BY annee, tour, party_label, ROLLUP (code_departement, code_circonscription)
)
SELECT *, CASE WHEN sum(votes) OVER whole > 0 THEN votes / sum(votes) OVER whole ELSE 0 END
              AS vote_share
FROM sums
WINDOW whole AS (PARTITION BY annee, tour, area_level, area)
