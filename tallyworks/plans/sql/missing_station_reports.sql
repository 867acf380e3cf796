SELECT annee, code_departement, code_commune, code_bureau, 3 - tour AS missing_tour,
       code_circonscription, inscrits
FROM ${stream_latest_station_reports}
WHERE tour IN (1, 2)
QUALIFY count(*) OVER (PARTITION BY annee, code_departement, code_commune, code_bureau) = 1
