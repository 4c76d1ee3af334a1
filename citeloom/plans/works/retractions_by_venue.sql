-- uses: works_dump_load
SELECT venue, count(*) AS n_retracted FROM works_dump_load WHERE is_retracted GROUP BY venue
