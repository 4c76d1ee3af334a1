-- uses: named_ids
SELECT l.*, id AS named_id
FROM paper_lists l LEFT JOIN named_ids ON text = catalog_id
WHERE list_name = 'topic' AND abstract <> ''
