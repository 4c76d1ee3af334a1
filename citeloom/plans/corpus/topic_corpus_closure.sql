-- Each step carries the whole corpus forward, for as long as the step before it added something.
-- uses: topic_rows
WITH RECURSIVE corpus(step, paper_id, added) AS (
    SELECT DISTINCT 0, named_id, 0 FROM topic_rows WHERE named_id IS NOT NULL
    UNION ALL
    SELECT step + 1, paper_id, min(added)
    FROM (SELECT * FROM corpus
          UNION ALL
          SELECT step, cited_id, step + 1 FROM corpus JOIN paper_references USING (paper_id)
          GROUP BY step, cited_id HAVING count(DISTINCT paper_id) > 20)
    WHERE step IN (SELECT added FROM corpus)
    GROUP BY step, paper_id
)
SELECT DISTINCT paper_id, added AS added_round FROM corpus
