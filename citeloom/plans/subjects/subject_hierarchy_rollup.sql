WITH RECURSIVE subjects AS (
    SELECT * FROM catalog_terms WHERE kind = 'subject'
), links AS (
    SELECT term_id AS child, unnest([parent_id, second_parent_id]) AS parent FROM subjects
), below(top, member) AS (
    SELECT term_id, term_id FROM subjects
    UNION
    SELECT top, child FROM below JOIN links ON parent = member
)
SELECT top AS subject_id, count(DISTINCT member) - 1 AS n_descendants,
       count(DISTINCT paper_id) FILTER (member = top) AS n_direct, count(DISTINCT paper_id) AS n_total
FROM below LEFT JOIN paper_subjects ON paper_subjects.subject_id = member
GROUP BY top
