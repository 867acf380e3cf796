WITH lines AS (
    SELECT *, [s.voix FOR s IN slots] AS tallies,
           [inscrits, abstentions, votants, blancs, nuls, exprimes] || tallies AS numbers
    FROM ${distinct_lines}
), outcomes AS (
    SELECT line_id, annee, tour, unnest([
        ('missing_place', code_departement IS NULL OR libelle_departement IS NULL
            OR code_circonscription IS NULL OR libelle_circonscription IS NULL
            OR code_commune IS NULL OR code_bureau IS NULL, NULL::BIGINT),
        ('bad_district_label', NOT regexp_matches(libelle_circonscription, '^[0-9]'), NULL),
        ('missing_name', len([s FOR s IN slots IF s.nom IS NULL OR s.prenom IS NULL]) > 0, NULL),
        ('missing_count', list_count(numbers) < len(numbers), NULL),
        ('negative_count', list_min(numbers) < 0, NULL),
        ('register_sum', NULL, inscrits - abstentions - votants),
        ('ballot_sum', NULL, votants - blancs - nuls - exprimes),
        ('vote_sum', NULL, CASE WHEN list_count(tallies) = len(tallies)
                                THEN exprimes - coalesce(list_sum(tallies), 0)::BIGINT END)
    ]::STRUCT(rule VARCHAR, broken BOOLEAN, gap BIGINT)[], recursive := true)
    FROM lines
)
SELECT line_id, rule, annee, tour, gap FROM outcomes WHERE broken OR gap <> 0
