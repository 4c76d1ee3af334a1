-- Every name in the tables with its keys and its Soundex code. strip_accents stands in for canonical
-- decomposition, with which it agrees on Latin, Greek, Cyrillic and Chinese names.
-- uses: work_versions
WITH names(name) AS (
    SELECT unnest([display_name, normalized_name]) FROM authors
    UNION SELECT original_author FROM paper_authors
    UNION SELECT unnest(regexp_split_to_array(original_affiliation, '[,;]')) FROM paper_authors
    UNION SELECT unnest([a.name FOR a IN l.authors]) FROM library_papers l
    UNION SELECT unnest([a.author.display_name FOR a IN w.authorships]) FROM work_versions
    UNION SELECT concat_ws(' ', first_name, last_name) FROM author_records
    UNION SELECT unnest(list_concat([name], string_split(normalized_names, '||'))) FROM organisations
), folded AS (
    SELECT name, translate(
        replace(replace(replace(replace(strip_accents(lower(name)), 'ß', 'ss'), 'æ', 'ae'), 'þ', 'th'), 'œ', 'oe'),
        'ðøƒł<>:´,’./''";(){}!@#$%^&+*\-‐–', 'dofl') AS text
    FROM names
), keyed AS (
    SELECT name, nullif(array_to_string(words, ''), '') AS full_key,
           CASE WHEN len(words) = 1 THEN words[1] ELSE left(words[1], 1) || words[-1] END AS short_key
    FROM (SELECT name, [word FOR word IN string_split(text, ' ') IF word <> ''] AS words FROM folded)
), coded AS (
    SELECT *, translate(
        regexp_replace(left(full_key, 1) || translate(substr(full_key, 2), 'hw', ''), '[^a-z]', 'a', 'g'),
        'abcdefghijklmnopqrstuvwxyz', '01230120022455012623010202') AS digits
    FROM keyed
)
SELECT name, full_key, short_key,
       CASE WHEN regexp_matches(full_key, '^[a-z]')
            THEN rpad(left(full_key, 1) || array_to_string(
                [digits[i] FOR i IN range(2, length(digits) + 1) IF digits[i] NOT IN ('0', digits[i - 1])], ''), 4, '0')
            ELSE full_key END AS sound
FROM coded
