SELECT model, unnest([
    {actual: 'Lost', predicted: 'Lost', n_rows: count(*) FILTER (NOT won AND NOT guess)},
    {actual: 'Lost', predicted: 'Won', n_rows: count(*) FILTER (NOT won AND guess)},
    {actual: 'Won', predicted: 'Lost', n_rows: count(*) FILTER (won AND NOT guess)},
    {actual: 'Won', predicted: 'Won', n_rows: count(*) FILTER (won AND guess)}
], recursive := true)
FROM ${baseline_predictions}
GROUP BY model
