-- uses: signature_link_export, named_records, name_keys
WITH placed AS (
    SELECT l.source, person_label, unnest(['works', 'library', 'name']) AS scheme,
           coalesce('=' || unnest([author_id, library_author_id, short_key]), record_id::VARCHAR) AS id
    FROM signature_link_export l JOIN named_records r USING (record_id) JOIN name_keys k ON k.name = r.name
    WHERE person_label <> ''
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY source, scheme, id, person_label) AS overlap,
           count(*) OVER (PARTITION BY source, scheme, id) AS in_group,
           count(*) OVER (PARTITION BY source, scheme, person_label) AS of_person
    FROM placed
)
SELECT source, scheme, count(*) AS n_signatures, count(DISTINCT person_label) AS n_persons,
       count(DISTINCT id) AS n_groups, count(DISTINCT id) FILTER (overlap < in_group) AS n_mixed_groups,
       count(DISTINCT person_label) FILTER (overlap < of_person) AS n_split_persons,
       avg(overlap / in_group) AS b3_precision, avg(overlap / of_person) AS b3_recall,
       2 * b3_precision * b3_recall / (b3_precision + b3_recall) AS b3_f1
FROM sized GROUP BY source, scheme
