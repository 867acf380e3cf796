WITH tallies AS (
    SELECT model, count(*) AS n_rows, count(*) FILTER (won) AS n_won,
           count(*) FILTER (won AND guess) AS right_won,
           count(*) FILTER (NOT won AND NOT guess) AS right_lost,
           count(*) FILTER (won <> guess) AS wrong
    FROM ${baseline_predictions}
    GROUP BY model
)
SELECT model, n_rows, (n_rows - wrong) / n_rows AS accuracy,
       (n_won * 2 * right_won / greatest(2 * right_won + wrong, 1)
        + (n_rows - n_won) * 2 * right_lost / greatest(2 * right_lost + wrong, 1)) / n_rows
           AS f1_weighted,
       row_number() OVER (ORDER BY f1_weighted DESC, accuracy DESC, model)::INTEGER AS model_rank
FROM tallies
