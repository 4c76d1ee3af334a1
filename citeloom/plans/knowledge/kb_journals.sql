-- uses: entity_properties
SELECT line_no, id,
       list_has_any(classes, ['Q5633421', 'Q737498', 'Q773668', 'Q1002697', 'Q73364223']) AS is_journal,
       list_has_any(properties, ['P236', 'P8375', 'P1156', 'P5115']) AS has_journal_ids,
       cleaned['P1476'] AS title, cleaned['P1813'] AS short_name, cleaned['P6366'] AS catalog_id,
       cleaned['P236'] AS issn, cleaned['P8375'] AS agency_id, cleaned['P1156'] AS index_id,
       cleaned['P6180'] AS metrics_id, cleaned['P5115'] AS open_access_id, cleaned['P3181'] AS citation_id,
       cleaned['P856'] AS web_page, firsts['P123'] AS publisher_id, coalesce(every['P123'], []) AS publisher_ids,
       firsts['P127'] AS owner_id, coalesce(every['P127'], []) AS owner_ids, described.*
FROM entity_properties
WHERE is_journal OR has_journal_ids
