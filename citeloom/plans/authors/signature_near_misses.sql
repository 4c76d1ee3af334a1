-- uses: signature_link_export
WITH unlinked AS (
    SELECT * FROM named_records ANTI JOIN signature_link_export USING (record_id) WHERE starts_with(source, 'set_')
), closest AS (
    SELECT record_id, work_id, position, a.full_key AS record_full_key, b.full_key AS library_full_key,
           CAST(m.distance AS INTEGER) AS distance, similarity
    FROM unlinked r JOIN works_library_author_link l USING (library_id)
    JOIN name_keys a ON a.name = r.name
    JOIN name_keys b ON b.name = library_name, LATERAL (/* include: name_measures */) m
    WHERE similarity > 0.5 AND m.distance <= 5
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY m.distance, similarity DESC, work_id, position) = 1
)
SELECT record_id, source, library_id, closest.* EXCLUDE (record_id) FROM unlinked LEFT JOIN closest USING (record_id)
