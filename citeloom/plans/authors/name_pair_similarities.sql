-- uses: name_keys
SELECT DISTINCT a.full_key AS key_a, b.full_key AS key_b, CAST(distance AS INTEGER) AS distance, jaro_winkler,
       same_sound,
       len(list_intersect(string_split(key_a, ''), string_split(key_b, '')))
           / len(list_distinct(string_split(key_a || key_b, ''))) AS char_jaccard
FROM paper_authors JOIN authors USING (author_id)
JOIN name_keys a ON a.name = original_author
JOIN name_keys b ON b.name = display_name, LATERAL (/* include: name_measures */)
WHERE a.full_key IS NOT NULL AND b.full_key IS NOT NULL
