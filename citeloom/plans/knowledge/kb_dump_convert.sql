-- uses: entity_claims
WITH counted AS (
    SELECT line_no, count(*) AS claims, sum(len(json_extract(claim, '$.qualifiers.*[*]'))) AS qualifiers,
           sum(json_array_length(claim, '$.references')) AS sources
    FROM entity_claims
    GROUP BY line_no
)
SELECT line_no, id, e.type AS entity_type, e.labels['en'].value AS label_en,
       coalesce(cardinality(e.labels), 0)::INTEGER AS n_labels,
       coalesce(cardinality(e.descriptions), 0)::INTEGER AS n_descriptions,
       coalesce(cardinality(e.sitelinks), 0)::INTEGER AS n_sitelinks,
       coalesce(len(flatten(map_values(e.aliases))), 0)::INTEGER AS n_aliases,
       coalesce(claims, 0)::INTEGER AS n_claims, coalesce(qualifiers, 0)::INTEGER AS n_qualifiers,
       coalesce(sources, 0)::INTEGER AS n_references
FROM entity_lines LEFT JOIN counted USING (line_no)
