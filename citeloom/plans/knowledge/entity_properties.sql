-- Each entity with maps from a property to its values, its first value and its cleaned first value, and with
-- its country and cleaned names.
-- uses: kb_claim_values
WITH per_property AS (
    SELECT line_no, property, list(value ORDER BY position) AS stated FROM kb_claim_values GROUP BY ALL
), per_line AS (
    SELECT line_no, list(property) AS properties,
           map(list(property), list([v FOR v IN stated IF v IS NOT NULL])) AS every,
           map(list(property), list(stated[1])) AS firsts,
           map(list(property), list(trim(replace(lower(stated[1]), '"', ''), ' '))) AS cleaned
    FROM per_property
    GROUP BY line_no
), entities AS (
    SELECT line_no, id, e.type AS entity_type, coalesce(properties, []) AS properties,
           coalesce(every['P31'], []) AS classes, every, firsts, cleaned,
           [trim(replace(lower(e.labels[k].value), '"', ''), ' ') FOR k IN ['en', 'fr', 'de', 'es']] AS labels,
           [[trim(replace(lower(a.value), '"', ''), ' ') FOR a IN e.aliases[k]]
            FOR k IN ['en', 'fr', 'de', 'es']] AS aliases
    FROM entity_lines LEFT JOIN per_line USING (line_no)
), countries AS (
    SELECT DISTINCT ON (id) id, cleaned FROM entities WHERE list_contains(classes, 'Q6256') ORDER BY id, line_no
)
SELECT x.*, {
    'country_id': x.firsts['P17'], 'iso2': c.cleaned['P297'], 'iso3': c.cleaned['P298'],
    'label_en': labels[1], 'label_fr': labels[2], 'label_de': labels[3], 'label_es': labels[4],
    'aliases_en': aliases[1], 'aliases_fr': aliases[2], 'aliases_de': aliases[3], 'aliases_es': aliases[4]
} AS described
FROM entities x LEFT JOIN countries c ON c.id = x.firsts['P17']
