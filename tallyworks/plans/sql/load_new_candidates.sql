WITH input AS MATERIALIZED (
    SELECT *, [strip_accents(lower(rtrim(part, ' '))) FOR part IN [nom, prenom]] AS name_key,
           strip_accents(lower(rtrim(bord_pol, ' '))) AS party_key
    FROM ${municipal_load_rows}
    WHERE bord_pol IS NOT NULL
), stored AS (
    SELECT [strip_accents(lower(rtrim(part, ' '))) FOR part IN [nom, prenom]] AS name_key
    FROM candidats
), parties AS (
    SELECT party_key, first(label ORDER BY id NULLS LAST, label) AS party_label
    FROM (SELECT strip_accents(lower(rtrim(label, ' '))) AS party_key, label, id
          FROM bords_politiques
          UNION ALL
          SELECT party_key, bord_pol, NULL FROM input)
    GROUP BY party_key
), first_rows AS (
    SELECT * FROM input ANTI JOIN stored USING (name_key)
    QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY position) = 1
)
SELECT (SELECT coalesce(max(id), 0) FROM candidats) + row_number() OVER (ORDER BY position) AS id,
       nom, prenom, party_label
FROM first_rows JOIN parties USING (party_key)
