-- Every text in the tables that names a catalog id, with that id.
SELECT text, CAST(trim(text, ' ') AS BIGINT) AS id
FROM (
    SELECT journal_id AS text FROM papers
    UNION SELECT catalog_id FROM library_papers
    UNION SELECT catalog_id FROM paper_lists
)
WHERE regexp_full_match(text, ' *[0-9]{1,18} *')
