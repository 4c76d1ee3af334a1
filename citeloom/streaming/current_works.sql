-- uses: works_dump_load
SELECT work_id, line_no, updated_date, doi, title, is_retracted, cited_by_count, n_authors FROM works_dump_load
