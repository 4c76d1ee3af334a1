-- uses: author_identity_clusters, person_id_link, catalog_author_rows
WITH authorships AS (
    SELECT cluster_id, r.* FROM catalog_author_rows r JOIN author_identity_clusters USING (author_id)
), named AS (
    SELECT cluster_id, name FROM authorships GROUP BY cluster_id, author_id, name
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, author_id) = 1
), ids AS (
    SELECT cluster_id, list_sort(list_distinct(list(author_id))) AS author_ids,
           list_sort(list_distinct(list(library_author_id))) AS library_author_ids,
           list_sort(list_distinct(list(person_id))) AS person_ids
    FROM person_id_link JOIN author_identity_clusters USING (author_id) GROUP BY cluster_id
), affiliated AS (
    SELECT cluster_id, list_sort(list_distinct(flatten(list(affiliation_ids)))) AS affiliation_ids
    FROM authorships GROUP BY cluster_id
), cited AS (
    SELECT cluster_id, pub_year,
           (SELECT count(DISTINCT r.paper_id) FROM paper_references r
            WHERE cited_id = own.paper_id AND r.paper_id <> cited_id) AS citations
    FROM (SELECT DISTINCT cluster_id, paper_id FROM authorships) own JOIN papers USING (paper_id)
), figures AS (
    SELECT cluster_id, count(*) AS n_papers, min(pub_year) AS first_year, max(pub_year) AS last_year,
           sum(citations)::BIGINT AS n_citations, (count(*) FILTER (citations >= place))::INT AS h_index
    FROM (SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY citations DESC) AS place FROM cited)
    GROUP BY cluster_id
)
SELECT * FROM named JOIN ids USING (cluster_id) JOIN affiliated USING (cluster_id) JOIN figures USING (cluster_id)
