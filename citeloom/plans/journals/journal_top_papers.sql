SELECT paper_id, journal_id,
       count(*) OVER (PARTITION BY journal_id) AS n_papers,
       row_number() OVER (PARTITION BY journal_id ORDER BY paper_rank NULLS FIRST, paper_id) AS rank_position,
       row_number() OVER (PARTITION BY journal_id ORDER BY pub_year DESC NULLS LAST, paper_id)
           AS recency_position
FROM papers
WHERE journal_id <> ''
QUALIFY 5 * least(rank_position, recency_position) <= n_papers
