-- uses: kb_dump_convert, kb_claim_values
SELECT * FROM kb_dump_convert
WHERE id = (SELECT value FROM kb_claim_values WHERE property = 'P123' AND value IS NOT NULL
            GROUP BY value ORDER BY count(*) DESC, value LIMIT 1)
