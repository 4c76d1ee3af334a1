-- The accepted lines of the feed, parsed.
SELECT line_no, delivered_at, replace(w.id, 'https://works.example/', '') AS work_id, w
FROM (
    SELECT line_no, delivered_at, json_transform(CASE WHEN json_valid(line) THEN line END, '{
        "id": "VARCHAR", "doi": "VARCHAR", "title": "VARCHAR", "updated_date": "VARCHAR",
        "publication_year": "BIGINT", "cited_by_count": "BIGINT", "is_retracted": "BOOLEAN",
        "ids": {"catalog": "BIGINT"}, "host_venue": {"display_name": "VARCHAR"},
        "concepts": [{"display_name": "VARCHAR", "level": "BIGINT"}],
        "abstract_inverted_index": "MAP(VARCHAR, BIGINT[])",
        "authorships": [{"author": {"id": "VARCHAR", "display_name": "VARCHAR", "person_id": "VARCHAR"},
                         "institutions": [{"id": "VARCHAR"}]}]}') AS w
    FROM works_dump
)
WHERE w.id IS NOT NULL
