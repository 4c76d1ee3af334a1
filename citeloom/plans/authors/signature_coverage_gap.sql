-- uses: signature_link_export
SELECT record_id, source, library_id, library_id IN (SELECT library_id FROM library_papers) AS in_library
FROM named_records
WHERE starts_with(source, 'set_') AND library_id IS NOT NULL
  AND library_id NOT IN (SELECT library_id FROM signature_link_export)
