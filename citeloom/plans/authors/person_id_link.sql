-- uses: fitting_records
SELECT DISTINCT l.*, r.person_id
FROM catalog_library_author_link l
LEFT JOIN fitting_records r
  ON r.link IS NOT DISTINCT FROM l AND r.doi = l.doi AND r.source = 'person_file' AND r.person_id <> ''
