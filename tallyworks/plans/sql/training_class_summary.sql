SELECT winning_party AS class_name,
       (row_number() OVER (ORDER BY winning_party) - 1)::INTEGER AS class_index,
       count(*) AS n_rows,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight,
       least(5, min(count(*)) OVER ())::INTEGER AS usable_folds
FROM ${build_feature_table}
GROUP BY winning_party
