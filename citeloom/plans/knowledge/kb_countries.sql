-- uses: entity_properties
SELECT line_no, id, labels[1] AS label_en, cleaned['P297'] AS iso2, cleaned['P298'] AS iso3
FROM entity_properties
WHERE list_contains(classes, 'Q6256')
