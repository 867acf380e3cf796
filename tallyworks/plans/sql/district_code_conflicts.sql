SELECT district_code, code_departement, count(DISTINCT line_id) AS n_lines,
       row_number() OVER (PARTITION BY district_code ORDER BY n_lines DESC, code_departement) = 1
           AS is_main
FROM ${slotted_stations}
WHERE district_code IS NOT NULL AND code_departement IS NOT NULL
GROUP BY district_code, code_departement
QUALIFY count(*) OVER (PARTITION BY district_code) > 1
