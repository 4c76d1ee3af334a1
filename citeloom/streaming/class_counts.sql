-- uses: kb_claim_values, kb_dump_convert
SELECT value AS class_id, count(*) AS n_entities, CAST(sum(n_claims) AS BIGINT) AS n_claims
FROM (SELECT DISTINCT line_no, value FROM kb_claim_values WHERE property = 'P31' AND value IS NOT NULL)
JOIN kb_dump_convert USING (line_no)
GROUP BY value
