-- uses: named_records, library_author_rows, paper_subject_levels, usable_paper_vectors
SELECT record_id, source, short_key AS block, list_sort(list_distinct(coalesce(affiliations, []))) AS affiliations,
       list_sort(list_distinct(coalesce(team, []))) AS coauthor_keys, coalesce(s.level0_ids, []) AS level0_ids,
       coalesce(s.level1_ids, []) AS level1_ids,
       list_sort(coalesce(s.level0_ids || s.level1_ids, [])) AS subject_ids, paper_vector AS vector
FROM named_records
LEFT JOIN name_keys USING (name)
LEFT JOIN distinct_library USING (library_id)
LEFT JOIN (SELECT library_id, list(full_key) AS team FROM library_author_rows GROUP BY ALL) USING (library_id)
LEFT JOIN paper_subject_levels s ON s.paper_id = named_id
LEFT JOIN usable_paper_vectors v ON v.paper_id = named_id
WHERE starts_with(source, 'set_')
