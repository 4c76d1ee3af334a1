-- uses: kb_journals, kb_conferences, kb_organisations
SELECT kind, v.line_no AS venue_line_no, o.line_no AS org_line_no, v.id AS venue_id, v.label_en AS venue_label,
       o.id AS org_id, o.label_en AS org_label, o.iso2 AS org_iso2
FROM (SELECT 'journal' AS kind, line_no, id, label_en, publisher_id FROM kb_journals
      UNION ALL
      SELECT 'conference', line_no, id, label_en, publisher_id FROM kb_conferences) v
JOIN kb_organisations o ON o.id = v.publisher_id
