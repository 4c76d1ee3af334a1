-- uses: name_keys, paper_subject_levels
WITH pairs AS (
    SELECT paper_id, author_id, nullif(lower(doi), '') AS doi, display_name AS name, full_key, short_key,
           list_sort(list_distinct(list(affiliation_id))) AS affiliation_ids
    FROM paper_authors JOIN papers USING (paper_id) JOIN authors USING (author_id)
    LEFT JOIN name_keys k ON k.name = normalized_name
    GROUP BY ALL
), teams AS (
    SELECT paper_id, list_sort(list(author_id)) AS coauthor_ids,
           list_sort(list_distinct(list(full_key))) AS coauthor_keys
    FROM pairs
    GROUP BY paper_id
)
SELECT pairs.*, coauthor_ids, coauthor_keys, level0_ids, level1_ids, deep_ids
FROM pairs JOIN teams USING (paper_id) JOIN paper_subject_levels USING (paper_id)
