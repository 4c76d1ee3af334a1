SELECT DISTINCT *, concat_ws(' ', first_name, last_name) AS name FROM author_records
