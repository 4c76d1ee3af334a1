-- The measures between the name_keys rows a and b. DuckDB measures bytes, so each character of the pair is
-- first replaced by an ASCII character of its own.
SELECT levenshtein(x, y) AS distance, jaro_similarity(x, y) AS jaro,
       len([n FOR n IN range(1, 5) IF left(x, n) = left(y, n)]) AS common_prefix,
       CASE WHEN round(jaro, 9) > 0.7 THEN jaro + common_prefix * 0.1 * (1 - jaro) ELSE jaro END AS jaro_winkler,
       round(jaro_winkler, 9) AS similarity, a.sound = b.sound AS same_sound,
       a.short_key = b.short_key OR (similarity > 0.82 AND distance < 3 AND same_sound) AS strict,
       a.short_key = b.short_key OR same_sound OR (similarity > 0.70 AND distance < 4) AS loose,
       a.short_key = b.short_key OR same_sound OR (similarity > 0.75 AND distance < 4) AS loose_outside
FROM (
    SELECT array_to_string(list_distinct(string_split(a.full_key || b.full_key, '')), '') AS alphabet,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS stand_ins,
           translate(a.full_key, alphabet, stand_ins) AS x, translate(b.full_key, alphabet, stand_ins) AS y
)
