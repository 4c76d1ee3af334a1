-- uses: name_keys
SELECT author_id, full_key, short_key FROM authors LEFT JOIN name_keys ON name = display_name
