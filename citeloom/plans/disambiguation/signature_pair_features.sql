-- uses: signature_feature_rows
SELECT a.record_id AS record_a, b.record_id AS record_b, source, block,
       len(list_intersect(a.affiliations, b.affiliations))
           / nullif(len(list_distinct(a.affiliations || b.affiliations)), 0) AS jaccard_affiliations,
       len(list_intersect(a.coauthor_keys, b.coauthor_keys))
           / nullif(len(list_distinct(a.coauthor_keys || b.coauthor_keys)), 0) AS jaccard_coauthors,
       len(list_intersect(a.level0_ids, b.level0_ids))
           / nullif(len(list_distinct(a.level0_ids || b.level0_ids)), 0) AS jaccard_level0,
       len(list_intersect(a.level1_ids, b.level1_ids))
           / nullif(len(list_distinct(a.level1_ids || b.level1_ids)), 0) AS jaccard_level1,
       len(list_intersect(a.subject_ids, b.subject_ids))
           / nullif(len(list_distinct(a.subject_ids || b.subject_ids)), 0) AS jaccard_subjects,
       list_dot_product(a.vector, b.vector)
           / nullif(sqrt(list_dot_product(a.vector, a.vector) * list_dot_product(b.vector, b.vector)), 0) AS cosine,
       (1 + coalesce(cosine, 0) + coalesce(jaccard_coauthors, 0) + coalesce(jaccard_subjects, 0)) / 4 AS score
FROM signature_feature_rows a JOIN signature_feature_rows b USING (source, block)
WHERE a.record_id > b.record_id
