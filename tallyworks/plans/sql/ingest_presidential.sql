WITH stations AS (SELECT * FROM ${complete_stations} WHERE libelle_departement ILIKE '%paris%'),
     presidential AS ${presidential_district_results},
     municipal AS (SELECT * FROM presidential WHERE false)
SELECT * EXCLUDE (election_type) FROM ${new_warehouse_facts}
