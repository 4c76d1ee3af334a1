-- uses: affiliation_match_evaluation
SELECT count(*) AS n_records,
       count(*) FILTER (exact_match OR match_position = 0) AS n_exact_first,
       count(*) FILTER (parent_match) AS n_parent,
       count(*) FILTER (any_match) AS n_any,
       count(*) FILTER (match_position > 0) AS n_lower,
       count(*) FILTER (match_position >= 0) AS n_ranked,
       count(*) FILTER (match_position = -1 AND NOT exact_match) AS n_not_exact,
       count(*) FILTER (match_position = -1 AND NOT (exact_match OR any_match)) AS n_wrong,
       count(*) FILTER (match_position = -2) AS n_unresolved
FROM affiliation_match_evaluation
