SELECT 'round_' || tour AS dataset, * EXCLUDE (tour) FROM ${full_vote_view} WHERE tour IN (1, 2)
