-- uses: entity_lines
SELECT line_no, language, CAST(position AS INTEGER) AS position, id,
       trim(replace(lower(term.value), '"', ''), ' ') AS name
FROM (
    SELECT line_no, id, entry.key AS language, 0 AS position, entry.value AS term
    FROM (SELECT line_no, id, unnest(map_entries(e.labels)) AS entry FROM entity_lines)
    UNION ALL
    SELECT line_no, id, entry.key, generate_subscripts(entry.value, 1), unnest(entry.value)
    FROM (SELECT line_no, id, unnest(map_entries(e.aliases)) AS entry FROM entity_lines)
)
WHERE language IN ('en', 'fr', 'de', 'es')
