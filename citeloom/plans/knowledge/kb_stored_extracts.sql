-- uses: entity_claims, kb_conferences, kb_countries, kb_journals, kb_organisations, kb_publishers
WITH held AS (
    SELECT line_no, list(role ORDER BY role) AS roles FROM (
        SELECT line_no, 'conference' AS role FROM kb_conferences
        UNION SELECT line_no, 'country' FROM kb_countries
        UNION SELECT line_no, 'journal' FROM kb_journals
        UNION SELECT line_no, 'organisation' FROM kb_organisations
        UNION SELECT line_no, 'publisher' FROM kb_publishers)
    GROUP BY line_no
), claimed AS (
    SELECT line_no, list_sort(list(DISTINCT property)) AS properties,
           count(*) FILTER (json_array_length(claim, '$.references') > 0) AS n_sourced
    FROM entity_claims GROUP BY line_no
)
SELECT line_no, id, roles, e.labels['en'].value AS label_en, e.descriptions['en'] ->> 'value' AS description_en,
       list_sort(list_distinct(coalesce([(link ->> 'site') FOR link IN map_values(e.sitelinks)], []))) AS sites,
       coalesce(properties, []) AS properties, coalesce(n_sourced, 0)::INT AS n_sourced_claims
FROM entity_lines JOIN held USING (line_no) LEFT JOIN claimed USING (line_no)
