-- uses: entity_properties
SELECT line_no, id, list_has_any(properties, ['P2427', 'P3500', 'P6782']) AS has_org_id,
       cleaned['P6366'] AS catalog_id, cleaned['P2427'] AS directory_id, cleaned['P3500'] AS registry_id,
       cleaned['P6782'] AS open_id, cleaned['P213'] AS name_id, cleaned['P856'] AS web_page,
       coalesce(every['P749'], []) AS parents, coalesce(every['P355'], []) AS subsidiaries, described.*
FROM entity_properties
WHERE list_has_any(classes, ['Q2085381', 'Q45400320'])
