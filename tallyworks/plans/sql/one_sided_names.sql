-- The names found only in the party lookup or only in the relation `roster`, which the including
-- query defines.
SELECT name, 'missing_from_lookup' AS status, count(*) AS n_lines
FROM roster
WHERE name NOT IN (SELECT full_name FROM party_lookup)
GROUP BY name
UNION ALL
SELECT full_name, 'unused_in_lookup', 0
FROM party_lookup
WHERE full_name NOT IN (SELECT name FROM roster)
