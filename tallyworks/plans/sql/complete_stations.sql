-- Station rows that have all their place columns, and both names in every used slot.
SELECT *
FROM ${slotted_stations}
WHERE code_departement IS NOT NULL AND libelle_departement IS NOT NULL
  AND code_circonscription IS NOT NULL AND libelle_circonscription IS NOT NULL
  AND len(list_filter(slots, lambda s: s.nom IS NULL OR s.prenom IS NULL)) = 0
