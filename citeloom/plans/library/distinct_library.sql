-- uses: named_ids
SELECT DISTINCT l.*, id AS named_id FROM library_papers l LEFT JOIN named_ids ON text = catalog_id
