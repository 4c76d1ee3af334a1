-- The lines of the dump that hold an entity, parsed.
SELECT line_no, e.id AS id, e
FROM (
    SELECT line_no, json_transform(CASE WHEN json_valid(text) THEN text END, '{
        "id": "VARCHAR", "type": "VARCHAR", "labels": "MAP(VARCHAR, STRUCT(value VARCHAR))",
        "descriptions": "MAP(VARCHAR, JSON)", "sitelinks": "MAP(VARCHAR, JSON)",
        "aliases": "MAP(VARCHAR, STRUCT(value VARCHAR)[])", "claims": "MAP(VARCHAR, JSON[])"}') AS e
    FROM (SELECT line_no, regexp_replace(line, ',$', '') AS text FROM entity_dump WHERE length(line) > 10)
)
WHERE e.id IS NOT NULL AND e.type IS NOT NULL
