-- Each station's latest report, among the rows that name their station and district.
SELECT *
FROM ${slotted_stations}
WHERE code_departement IS NOT NULL AND code_commune IS NOT NULL AND code_bureau IS NOT NULL
  AND code_circonscription IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY annee, tour, code_departement, code_commune, code_bureau
    ORDER BY received_at DESC, line_id DESC) = 1
