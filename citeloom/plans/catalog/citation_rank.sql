WITH RECURSIVE edges AS MATERIALIZED (
    SELECT paper_id, cited_id, count(*) OVER (PARTITION BY paper_id) AS degree
    FROM (SELECT DISTINCT paper_id, cited_id FROM paper_references)
    WHERE paper_id <> cited_id
      AND paper_id IN (SELECT paper_id FROM papers) AND cited_id IN (SELECT paper_id FROM papers)
), scores(step, paper_id, score) AS (
    SELECT 0, paper_id, 1e0 / count(*) OVER () FROM papers
    UNION ALL
    SELECT s.step + 1, s.paper_id,
           0.15e0 / count(*) OVER () + 0.85e0 * (
               coalesce(inflow, 0)
               + sum(CASE WHEN citing.paper_id IS NULL THEN s.score ELSE 0 END) OVER () / count(*) OVER ())
    FROM scores s
    LEFT JOIN (SELECT cited_id, sum(score / degree) AS inflow FROM scores JOIN edges USING (paper_id)
               GROUP BY cited_id) ON cited_id = s.paper_id
    LEFT JOIN (SELECT DISTINCT paper_id FROM edges) citing ON citing.paper_id = s.paper_id
    WHERE s.step < 20
)
SELECT paper_id, score FROM scores WHERE step = 20
