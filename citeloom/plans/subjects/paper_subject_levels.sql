SELECT paper_id,
       list_sort(list_distinct(list(CASE WHEN subject_level = 0 THEN term_id END))) AS level0_ids,
       list_sort(list_distinct(list(CASE WHEN subject_level = 1 THEN term_id END))) AS level1_ids,
       list_sort(list_distinct(list(CASE WHEN subject_level > 1 THEN term_id END))) AS deep_ids,
       list_sort(list_distinct(list(normalized_name))) AS subject_names
FROM papers
LEFT JOIN paper_subjects USING (paper_id)
LEFT JOIN catalog_terms ON term_id = subject_id AND kind = 'subject'
GROUP BY paper_id
