-- uses: name_keys, works_dump_load
WITH listed AS (
    SELECT work_id, CAST(place AS INTEGER) AS position, doi, catalog_id,
           replace(entry.author.id, 'https://works.example/', '') AS author_id,
           replace(entry.author.person_id, 'https://person.example/', '') AS person_id,
           entry.author.display_name AS name, full_key, short_key,
           list_sort(list_distinct(coalesce(
               [replace(i.id, 'https://works.example/', '') FOR i IN entry.institutions], []))) AS institution_ids,
           coalesce(concepts, []) AS concepts
    FROM (SELECT work_id, doi, catalog_id, w.concepts AS concepts, unnest(w.authorships) AS entry,
                 generate_subscripts(w.authorships, 1) AS place
          FROM works_dump_load JOIN work_versions USING (work_id, line_no))
    LEFT JOIN name_keys k ON k.name = entry.author.display_name
)
SELECT * EXCLUDE (concepts),
       list_sort(list_distinct(list(author_id) OVER (PARTITION BY work_id))) AS coauthor_ids,
       list_sort(list_distinct(list(short_key) OVER (PARTITION BY work_id))) AS coauthor_short_keys,
       list_sort(list_distinct([c.display_name FOR c IN concepts IF c.level = 0])) AS level0_names,
       list_sort(list_distinct([c.display_name FOR c IN concepts IF c.level = 1])) AS level1_names
FROM listed
