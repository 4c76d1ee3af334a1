SELECT library_id, bool_or(place = 1) AS is_source, bool_or(list_name = 'train') AS in_train,
       bool_or(list_name = 'val') AS in_val, title, catalog_id, pub_year
FROM (SELECT list_name, place, string_split(entry, '|')[place] AS library_id
      FROM paper_lists, range(1, 4) places(place)
      WHERE list_name IN ('train', 'val'))
JOIN library_papers USING (library_id)
WHERE library_id <> ''
GROUP BY ALL
