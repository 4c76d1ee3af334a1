-- uses: entity_properties
SELECT line_no, id, list_contains(properties, 'P5127') AS has_call_id, cleaned['P5127'] AS call_id,
       cleaned['P1476'] AS title, cleaned['P1813'] AS short_name, cleaned['P6366'] AS catalog_id,
       cleaned['P8375'] AS agency_id, cleaned['P1156'] AS index_id, cleaned['P6180'] AS metrics_id,
       cleaned['P856'] AS web_page, firsts['P123'] AS publisher_id, coalesce(every['P123'], []) AS publisher_ids,
       firsts['P127'] AS owner_id, coalesce(every['P127'], []) AS owner_ids, described.*
FROM entity_properties
WHERE list_has_any(classes, ['Q47258130', 'Q15900647'])
