-- The stored turnout rows of presidential elections, with their natural key.
SELECT t.*, annee, tour, code AS district_code
FROM scrutins_circonscriptions t
JOIN scrutins e ON e.id = id_scrutin
JOIN circonscriptions d ON d.id = id_circonscription
WHERE type = 'Presidentielle'
