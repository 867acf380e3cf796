WITH elections AS (
    SELECT id, min(id) OVER (PARTITION BY type, annee, tour) AS kept FROM scrutins
), districts AS (
    SELECT id, min(id) OVER (PARTITION BY code) AS kept FROM circonscriptions
), turnout AS (
    SELECT t.id, coalesce(e.kept, id_scrutin) AS election,
           coalesce(d.kept, id_circonscription) AS district,
           min(t.id) OVER (PARTITION BY election, district) AS kept
    FROM scrutins_circonscriptions t
    LEFT JOIN elections e ON e.id = id_scrutin
    LEFT JOIN districts d ON d.id = id_circonscription
)
SELECT min(v.id) AS id, id_candidat,
       coalesce(t.kept, v.id_scrutin_circonscription) AS id_scrutin_circonscription,
       election AS id_scrutin, district AS id_circonscription, voix, count(*) AS copies
FROM votes v LEFT JOIN turnout t ON t.id = v.id_scrutin_circonscription
GROUP BY ALL
