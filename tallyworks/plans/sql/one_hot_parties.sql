WITH known AS (
    SELECT list_sort(list(DISTINCT party_label)) AS labels
    FROM ${party_results} JOIN ${elections_by_recency} USING (election_type, election_year)
    WHERE election_type = 'Presidentielle' AND recency = 2
)
SELECT district_code, party_label, category,
       (list_position((SELECT labels FROM known), category) - 1)::INTEGER AS category_index,
       (party_label = category)::INTEGER AS indicator
FROM (SELECT *, unnest((SELECT labels FROM known)) AS category FROM ${build_feature_table})
