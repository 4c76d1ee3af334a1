-- uses: entity_lines
SELECT line_no, id, entry.key AS property, generate_subscripts(entry.value, 1) AS position,
       unnest(entry.value) AS claim
FROM (SELECT line_no, id, unnest(map_entries(e.claims)) AS entry FROM entity_lines)
