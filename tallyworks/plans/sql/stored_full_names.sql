-- The stored candidates with their names written as in the lists.
SELECT *, rtrim(nom, ' ') || ' ' || rtrim(prenom, ' ') AS stored_name FROM candidats
