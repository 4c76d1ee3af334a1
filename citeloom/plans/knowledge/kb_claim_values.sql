-- uses: entity_claims
SELECT line_no, property, CAST(position AS INTEGER) AS position, id, claim ->> '$.rank' AS claim_rank,
       CASE WHEN json_type(claim, '$.mainsnak.datavalue.value') = 'VARCHAR'
            THEN claim ->> '$.mainsnak.datavalue.value'
            ELSE coalesce(claim ->> '$.mainsnak.datavalue.value.id', claim ->> '$.mainsnak.datavalue.value.text')
       END AS value
FROM entity_claims
