-- uses: name_keys
WITH places AS (
    SELECT * FROM paper_authors WHERE author_seq IS NOT NULL AND original_author IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY paper_id, author_seq ORDER BY author_id, original_author) = 1
), trials AS (
    SELECT original_author, true AS is_right, author_id FROM places
    UNION
    SELECT p.original_author, false, n.author_id
    FROM places p JOIN places n ON n.paper_id = p.paper_id AND n.author_seq = p.author_seq::BIGINT + 1
    WHERE n.author_id <> p.author_id
), verdicts AS (
    SELECT is_right, unnest(['short_key', 'strict', 'loose_outside', 'loose']) AS rule,
           unnest([a.short_key = b.short_key, m.strict, m.loose_outside, m.loose]) AS accepted
    FROM trials JOIN authors USING (author_id)
    JOIN name_keys a ON a.name = original_author
    JOIN name_keys b ON b.name = display_name, LATERAL (/* include: name_measures */) m
    WHERE a.full_key IS NOT NULL AND b.full_key IS NOT NULL
)
SELECT rule, count(*) FILTER (is_right) AS n_right, count(*) FILTER (is_right AND accepted) AS n_right_accepted,
       count(*) FILTER (NOT is_right) AS n_wrong, count(*) FILTER (NOT is_right AND accepted) AS n_wrong_accepted
FROM verdicts
GROUP BY rule
